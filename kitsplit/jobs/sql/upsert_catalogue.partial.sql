WITH winners AS (
    SELECT *, coalesce(len(components), 0) AS item_count,
           list_sum([c.item_price FOR c IN components]) AS item_total
    FROM entries WHERE NOT too_long
    QUALIFY row_number() OVER (
        PARTITION BY product, variant ORDER BY effective_at DESC, entry_id DESC) = 1),
listings AS (SELECT bundle_id, count(*) AS n FROM bundle_distributor GROUP BY ALL),
changed AS (
    SELECT bundle_id AS old_bundle_id, entry_id,
           if(bundle_id IS NULL, 'inserted', 'updated') AS action,
           bundle_size, bundle_name, bundle_price, item_count,
           if(bundle_id IS NULL, 1, coalesce(n, 0)) AS listing_count, item_total
    FROM winners
    LEFT JOIN variant_bundles USING (product, variant)
    LEFT JOIN listings USING (bundle_id)
    WHERE entry_kind != 'remove')
SELECT * FROM changed
UNION ALL
SELECT bundle_id, NULL, 'kept', bundle_size, bundle_name, bundle_price, count(bundle_item_id),
       coalesce(n, 0), sum(bundle_item_price)
FROM bundles
ANTI JOIN (FROM winners WHERE entry_kind = 'remove') USING (product, variant)
ANTI JOIN changed ON old_bundle_id = bundle_id
LEFT JOIN listings USING (bundle_id)
LEFT JOIN items USING (bundle_id)
GROUP BY bundle_id, bundle_size, bundle_name, bundle_price, n
