WITH wanted AS (
    SELECT *, if(acct_omitted, 'N/A', bundle_dist_acct) AS account
    FROM typed_entries JOIN variant_bundles USING (product, variant)
    WHERE entry_kind IN ('add', 'change') AND NOT too_long
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY bundle_id)),
new_items AS (
    SELECT entry_id, position, bundle_id, product, item_upc AS bundle_item_upc,
           item_name AS bundle_item_name, item_price AS bundle_item_price
    FROM wanted w JOIN entry_items c USING (entry_id)
    WHERE c.item_upc IS NOT NULL AND NOT EXISTS (
        FROM items i WHERE i.bundle_id = w.bundle_id AND i.item_upc = lower(rtrim(c.item_upc, ' ')))),
new_listings AS (
    SELECT entry_id, 0 AS position, bundle_id, product, bundle_dist_id, bundle_dist_name,
           account AS bundle_dist_acct
    FROM wanted w
    WHERE NOT EXISTS (
        FROM bundle_distributor d
        WHERE d.bundle_id = w.bundle_id AND d.bundle_dist_id IS NOT DISTINCT FROM w.bundle_dist_id
          AND lower(rtrim(d.bundle_dist_acct, ' ')) IS NOT DISTINCT FROM lower(rtrim(w.account, ' ')))),
seen AS (
    SELECT product, count(*) AS view_lines
    FROM bundles
    JOIN (SELECT bundle_id FROM items UNION ALL SELECT bundle_id FROM new_items) USING (bundle_id)
    JOIN (SELECT bundle_id FROM bundle_distributor UNION ALL SELECT bundle_id FROM new_listings)
        USING (bundle_id)
    GROUP BY ALL)
SELECT * EXCLUDE (product, view_lines), coalesce(view_lines, 0) AS view_lines
FROM (FROM new_items UNION ALL BY NAME FROM new_listings) LEFT JOIN seen USING (product)
