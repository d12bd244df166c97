WITH marked AS (
    SELECT *, is_bundle AND fix_upc IS NULL AND filedate IS NOT NULL AND account IS NOT NULL
                  AS is_child
    FROM sales)
SELECT recordseq AS source_recordseq, is_child, filedate, accountname, day, order_id, product_id,
       if(is_child, bundle_item_name, product_title) AS product_title,
       if(is_child, bundle_item_upc, variant_id) AS variant_id,
       if(is_child, bundle_item_upc, fix_upc) AS fix_upc,
       if(is_child, bundle_item_price, net_sales) AS net_sales, net_quantity
FROM marked LEFT JOIN lines ON is_child AND marked.product = lines.product
