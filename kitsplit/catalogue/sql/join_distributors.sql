SELECT bundle_id, bundle_upc, bundle_item_id, bundle_item_upc,
       row_number() OVER (PARTITION BY bundle_item_id)::INTEGER AS copy_no
FROM lines
