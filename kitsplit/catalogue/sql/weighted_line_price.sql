SELECT bundle_item_id, bundle_id, bundle_price, weight * bundle_price AS line_price
FROM items JOIN bundle USING (bundle_id)
