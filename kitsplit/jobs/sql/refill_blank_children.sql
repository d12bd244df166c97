WITH typed AS (
    SELECT product, lower(rtrim(bundle_size, ' ')) AS size, max(entry_id) AS entry_id
    FROM typed_entries WHERE entry_kind = 'add' AND len(components) > 0 GROUP BY ALL),
blanks AS (
    SELECT *, lower(rtrim(variant_title, ' ')) AS size
    FROM sales
    WHERE coalesce(product_price, total_sales, gross_sales, net_sales) IS NULL
      AND coalesce(product_title, variant_id, fix_upc) IS NULL)
SELECT recordseq AS source_recordseq, position, entry_id, filedate, accountname, product_id,
       item_name AS product_title, item_upc AS variant_id, item_upc AS fix_upc,
       item_price AS product_price, item_price AS total_sales, item_price AS gross_sales,
       item_price AS net_sales, net_quantity
FROM blanks JOIN typed USING (product, size) JOIN entry_items USING (entry_id)
