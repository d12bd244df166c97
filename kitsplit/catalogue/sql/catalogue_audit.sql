WITH findings(issue, bundle_id) AS (
    SELECT 'no_upc', bundle_id FROM bundles WHERE product IS NULL OR product = ''
    UNION ALL
    SELECT 'bad_price', bundle_id FROM bundle WHERE bundle_price IS NULL OR bundle_price <= 0
    UNION ALL
    SELECT 'no_items', bundle_id FROM bundle ANTI JOIN items USING (bundle_id)
    UNION ALL
    SELECT 'no_distributor', bundle_id FROM bundle ANTI JOIN bundle_distributor USING (bundle_id)
    UNION ALL
    SELECT DISTINCT 'zero_total', bundle_id FROM items JOIN bundle USING (bundle_id)
    WHERE abs(item_total) <= 0.000001
    UNION ALL
    SELECT 'bad_item_price', bundle_id FROM items JOIN bundle USING (bundle_id)
    WHERE bundle_item_price IS NULL OR bundle_item_price <= 0
    UNION ALL
    SELECT 'many_distributors', bundle_id FROM bundle JOIN bundle_distributor USING (bundle_id)
    QUALIFY count(*) OVER (PARTITION BY bundle_id) > 1
    UNION ALL
    SELECT 'shared_upc', a.bundle_id FROM bundles a JOIN bundles b USING (product)
    WHERE a.bundle_id != b.bundle_id
    UNION ALL
    SELECT 'orphan_items', bundle_id FROM items ANTI JOIN bundle USING (bundle_id)
    UNION ALL
    SELECT 'orphan_distributors', bundle_id
    FROM bundle_distributor ANTI JOIN bundle USING (bundle_id))
SELECT issue, bundle_id, count(*) AS occurrences FROM findings GROUP BY ALL
