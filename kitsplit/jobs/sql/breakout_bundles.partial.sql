SELECT * EXCLUDE (recordseq), recordseq AS source_recordseq, false AS is_child
FROM storefront_sales ANTI JOIN batch_parents USING (recordseq)
UNION ALL
SELECT s.* EXCLUDE (recordseq) REPLACE (
           bundle_item_name AS product_title,
           bundle_item_upc AS variant_id, bundle_item_upc AS fix_upc,
           bundle_item_price AS product_price, bundle_item_price AS total_sales,
           bundle_item_price AS gross_sales, bundle_item_price AS net_sales),
       recordseq, true
FROM storefront_sales s JOIN batch_parents USING (recordseq) LEFT JOIN lines USING (product)
