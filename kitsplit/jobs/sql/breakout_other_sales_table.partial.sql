WITH theirs AS (
    SELECT *, lower(rtrim(product_id, ' ')) AS product,
           coalesce(filedate = DATE '2023-06-30' AND lower(rtrim(accountname, ' ')) = 'korvelle'
                    AND lower(product_title) LIKE '%bundle%' AND variant_title IS NOT NULL, false)
               AS is_parent
    FROM partner_sales)
SELECT recordseq AS source_recordseq, false AS is_child, product_title, fix_upc, net_sales
FROM theirs WHERE NOT is_parent
UNION ALL
SELECT recordseq, true, bundle_item_name, bundle_item_upc, bundle_item_price
FROM theirs LEFT JOIN lines USING (product) WHERE is_parent
