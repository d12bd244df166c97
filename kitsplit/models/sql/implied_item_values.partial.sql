WITH complete AS (
    SELECT * FROM items JOIN bundle USING (bundle_id) WHERE bundle_price > 0
    QUALIFY bool_and(item_upc IS NOT NULL AND (bundle_item_price > 0) IS TRUE)
        OVER (PARTITION BY bundle_id))
SELECT item_upc, count(DISTINCT bundle_id) AS bundles, avg(bundle_item_price) AS list_price
FROM complete GROUP BY ALL
