SELECT product AS bundle_upc, variant AS bundle_variant, position, entry_id, item_upc, item_price,
       weight, weight * bundle_price AS line_price
FROM latest_entries JOIN entry_items USING (entry_id)
