SELECT recordseq AS source_recordseq,
       s.* EXCLUDE (recordseq) REPLACE (
           bundle_item_name AS product_title,
           bundle_item_upc AS variant_id, bundle_item_upc AS fix_upc,
           bundle_item_price AS product_price, bundle_item_price AS total_sales,
           bundle_item_price AS gross_sales, bundle_item_price AS net_sales)
FROM storefront_sales s JOIN parents USING (recordseq) LEFT JOIN lines USING (product)
