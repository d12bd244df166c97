SELECT DISTINCT bundle_id, bundle_upc, item_total FROM items JOIN bundle USING (bundle_id)
