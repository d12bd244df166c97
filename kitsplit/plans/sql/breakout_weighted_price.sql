SELECT recordseq AS source_recordseq, filedate, accountname, order_id, product_id,
       bundle_item_name AS product_title, bundle_item_upc AS variant_id, bundle_item_upc AS fix_upc,
       line_price AS product_price, line_price AS total_sales, line_price AS gross_sales,
       line_price AS net_sales, net_quantity
FROM parents LEFT JOIN lines USING (product)
