SELECT *, NULL::BIGINT AS source_recordseq FROM storefront_sales
UNION ALL
SELECT s.* REPLACE (
           (SELECT max(recordseq) FROM sales)
               + row_number() OVER (ORDER BY s.recordseq, bundle_item_id) AS recordseq,
           bundle_item_name AS product_title,
           bundle_item_upc AS variant_id, bundle_item_upc AS fix_upc,
           bundle_item_price AS product_price, bundle_item_price AS total_sales,
           bundle_item_price AS gross_sales, bundle_item_price AS net_sales),
       s.recordseq
FROM storefront_sales s JOIN batch_parents USING (recordseq) LEFT JOIN lines USING (product)
