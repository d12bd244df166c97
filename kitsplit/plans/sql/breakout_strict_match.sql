WITH tested AS (
    SELECT p.recordseq, b.bundle_id,
           CASE WHEN b.bundle_id IS NULL THEN 1
                WHEN (b.variant = p.variant) IS NOT TRUE THEN 2
                WHEN (lower(rtrim(d.bundle_dist_acct, ' ')) IN (account, 'n/a')) IS NOT TRUE THEN 3
                WHEN NOT EXISTS (FROM bundle_item i WHERE i.bundle_id = b.bundle_id) THEN 4
                ELSE 5 END AS stage
    FROM parents p
    LEFT JOIN bundles b USING (product)
    LEFT JOIN bundle_distributor d USING (bundle_id)),
chosen AS (
    SELECT recordseq, max(stage) AS best, max(bundle_id) FILTER (stage = 5) AS bundle_id
    FROM tested GROUP BY ALL)
SELECT recordseq AS source_recordseq,
       ['no_product', 'no_variant', 'not_listed', 'no_items', 'split'][best] AS outcome,
       bundle_id, bundle_item_id,
       if(best = 5, bundle_item_name, product_title) AS product_title,
       if(best = 5, bundle_item_upc, fix_upc) AS fix_upc,
       if(best = 5, bundle_item_price, net_sales) AS net_sales
FROM parents JOIN chosen USING (recordseq) LEFT JOIN items USING (bundle_id)
