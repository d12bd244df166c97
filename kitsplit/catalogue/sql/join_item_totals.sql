SELECT bundle_item_id, bundle_id, bundle_item_price, item_total
FROM items JOIN bundle USING (bundle_id)
