WITH contents AS (
    SELECT bundle_id, product, variant, list(item_upc ORDER BY item_upc) AS content
    FROM items JOIN bundles USING (bundle_id) GROUP BY ALL HAVING count(item_upc) = count(*)),
repeated AS (
    SELECT content, min(bundle_id) AS first_bundle_id, count(*) AS group_size
    FROM contents GROUP BY ALL HAVING count(*) > 1)
SELECT c.bundle_id, first_bundle_id, group_size, len(content) AS item_count,
       coalesce(c.product = b.product AND c.variant = b.variant, false) AS same_variant
FROM contents c JOIN repeated USING (content) JOIN bundles b ON b.bundle_id = first_bundle_id
