SELECT recordseq, filedate, accountname, product_id, product_title, net_sales,
       CASE WHEN product_title IS NULL THEN 'no_title'
            WHEN product_title NOT ILIKE '%bundle%' THEN 'no_keyword'
            ELSE 'no_variant_title' END AS reason,
       bool_or(s.variant = b.variant) IS TRUE AS variant_known
FROM sales s JOIN bundles b USING (product)
WHERE fix_upc IS NULL AND total_sales IS NOT NULL AND NOT is_bundle GROUP BY ALL
