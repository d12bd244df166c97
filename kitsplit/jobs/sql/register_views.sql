WITH staged AS (
    SELECT 'before' AS stage, * FROM bundle_item
    UNION ALL
    SELECT 'after', * FROM bundle_item WHERE bundle_item_price > 0),
weighted AS (
    SELECT *, bundle_item_price
               / nullif(sum(bundle_item_price) OVER (PARTITION BY stage, bundle_id), 0) AS weight
    FROM staged)
SELECT stage, bundle_upc, count(DISTINCT bundle_id) AS total_rows,
       count(d.bundle_id) AS line_rows,
       max(weight * bundle_price) FILTER (d.bundle_id IS NOT NULL) AS max_line_price
FROM weighted JOIN bundle USING (bundle_id) LEFT JOIN bundle_distributor d USING (bundle_id)
GROUP BY ALL
