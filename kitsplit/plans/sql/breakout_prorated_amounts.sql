WITH amounts AS (
    SELECT recordseq, product, variant, unnest(range(7)) AS n,
           unnest([gross_sales, discounts, returns, net_sales, shipping, taxes, total_sales])
               ::VARCHAR::DECIMAL(18, 2) AS amount
    FROM parents),
parts AS (
    SELECT recordseq, n, bundle_item_id, bundle_item_upc, amount,
           abs(amount * 100)::HUGEINT AS cents,
           coalesce(item_amount * 10000, 1)::HUGEINT AS basis,
           sum(basis) OVER (PARTITION BY recordseq, n) AS total
    FROM amounts LEFT JOIN (FROM variant_items WHERE item_amount > 0) USING (product, variant)),
shares AS (
    SELECT *, cents * basis // total AS whole,
           cents - sum(whole) OVER (PARTITION BY recordseq, n) AS left_over,
           row_number() OVER (
               PARTITION BY recordseq, n
               ORDER BY cents * basis % total DESC, bundle_item_id) AS place,
           (sign(amount) * (whole + (place <= left_over)::INTEGER)::BIGINT * 0.01)::DECIMAL(18, 2)
               AS share
    FROM parts)
SELECT recordseq, bundle_item_id, bundle_item_upc, s[1] AS gross_sales, s[2] AS discounts,
       s[3] AS returns, s[4] AS net_sales, s[5] AS shipping, s[6] AS taxes, s[7] AS total_sales
FROM (SELECT recordseq, bundle_item_id, bundle_item_upc, list(share ORDER BY n) AS s
      FROM shares GROUP BY ALL)
