WITH alone AS (
    SELECT lower(rtrim(variant_sku, ' ')) AS item_upc, count(*) AS n,
           median(product_price) AS price
    FROM sales WHERE kind = 'order' AND product_price > 0 AND fix_upc IS NULL GROUP BY ALL),
based AS (
    SELECT bundle_item_id, bundle_id, coalesce(n, 0) AS observations,
           coalesce(price, bundle_item_price) AS basis_price,
           basis_price / nullif(sum(basis_price) OVER (PARTITION BY bundle_id), 0) AS weight
    FROM items LEFT JOIN alone USING (item_upc))
SELECT based.*, weight * bundle_price AS line_price FROM based JOIN bundle USING (bundle_id)
