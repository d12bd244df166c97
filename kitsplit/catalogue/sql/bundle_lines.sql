SELECT bundle_upc, bundle_item_upc, bundle_item_name, bundle_price, bundle_item_price,
       weight AS bundle_weight, line_price AS bundle_line_price
FROM lines
