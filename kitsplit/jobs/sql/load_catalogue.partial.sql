SELECT entry_id, coalesce(position, 0) AS position, bundle_upc, bundle_variant, bundle_size,
       bundle_name, bundle_dist_id, bundle_price, bundle_dist_name,
       if(acct_omitted, 'N/A', bundle_dist_acct) AS bundle_dist_acct,
       item_upc AS bundle_item_upc, item_name AS bundle_item_name, item_price AS bundle_item_price
FROM typed_entries LEFT JOIN entry_items USING (entry_id)
WHERE entry_kind = 'add' AND NOT too_long
