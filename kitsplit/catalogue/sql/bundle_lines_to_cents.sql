WITH parts AS (
    SELECT bundle_item_id, bundle_id, bundle_item_upc,
           bundle_price::VARCHAR::DECIMAL(18, 2) AS price,
           abs(price * 100)::HUGEINT AS cents,
           (item_amount * 10000)::HUGEINT AS basis,
           sum(basis) OVER (PARTITION BY bundle_id) AS total
    FROM items JOIN bundle USING (bundle_id)
    WHERE item_amount > 0 AND bundle_price IS NOT NULL),
shares AS (
    SELECT *, cents * basis // total AS whole,
           cents - sum(whole) OVER (PARTITION BY bundle_id) AS left_over,
           row_number() OVER (
               PARTITION BY bundle_id ORDER BY cents * basis % total DESC, bundle_item_id) AS place
    FROM parts)
SELECT bundle_item_id, bundle_id, bundle_item_upc, price AS bundle_price,
       (sign(price) * (whole + (place <= left_over)::INTEGER)::BIGINT * 0.01)::DECIMAL(18, 2)
           AS line_price
FROM shares
