WITH codes AS (
    SELECT *, count(*) OVER (PARTITION BY bundle_id) AS size
    FROM (SELECT DISTINCT bundle_id, product, item_upc
          FROM items JOIN bundles USING (bundle_id) WHERE item_upc IS NOT NULL)
    QUALIFY size > 1)
SELECT a.bundle_id AS bundle_a, b.bundle_id AS bundle_b, count(*) AS shared_items,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM codes a JOIN codes b USING (item_upc)
WHERE a.bundle_id < b.bundle_id AND (a.product = b.product) IS NOT TRUE
GROUP BY a.bundle_id, b.bundle_id, a.size, b.size
HAVING similarity >= 0.6
