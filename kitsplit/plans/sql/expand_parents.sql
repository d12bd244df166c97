SELECT recordseq, product_id, bundle_item_upc, bundle_item_name, bundle_item_price AS booked_price
FROM parents LEFT JOIN lines USING (product)
