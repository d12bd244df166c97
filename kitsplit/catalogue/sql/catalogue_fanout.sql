WITH products AS (
    SELECT product, count(*) AS bundles, max(bundle_price) AS max_bundle_price
    FROM bundles WHERE product IS NOT NULL GROUP BY ALL),
counted AS (
    SELECT products.*, count(bundle_item_id) AS n, sum(bundle_item_price) AS booked_per_sale,
           count(*) FILTER (lower(bundle_item_name) LIKE '%bundle%') AS resplit_lines
    FROM products LEFT JOIN lines USING (product) GROUP BY ALL)
SELECT product, bundles, n AS lines, greatest(n, 1) AS children_per_sale, booked_per_sale,
       max_bundle_price, resplit_lines,
       children_per_sale - resplit_lines + resplit_lines * n AS rows_after_second_call
FROM counted
