WITH RECURSIVE bought AS (
    SELECT DISTINCT order_key, lower(rtrim(variant_sku, ' ')) AS code
    FROM sales
    WHERE kind = 'order' AND fix_upc IS NULL AND order_id IS NOT NULL AND variant_sku IS NOT NULL),
held AS (
    SELECT order_key, [code] AS codes FROM bought
    UNION ALL
    SELECT order_key, list_append(codes, code) AS more
    FROM held JOIN bought USING (order_key)
    WHERE code > codes[-1] AND len(codes) < 4
    QUALIFY count(*) OVER (PARTITION BY more) >= 3),
contents AS (
    SELECT list(item_upc) AS content FROM items JOIN bundle USING (bundle_id) GROUP BY bundle_id)
SELECT array_to_string(codes, '|') AS item_upcs, len(codes)::INTEGER AS set_size,
       count(*) AS order_count,
       EXISTS (FROM contents WHERE list_has_all(content, codes)) AS already_bundled
FROM held WHERE len(codes) > 1 GROUP BY codes
