SELECT bundle_item_id, bundle_id, weight FROM items JOIN bundle USING (bundle_id)
