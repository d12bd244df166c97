SELECT account, product,
       CASE WHEN product IS NULL THEN 'no_product_id'
            WHEN product IN (SELECT product FROM bundles JOIN items USING (bundle_id))
                THEN 'no_distributor'
            WHEN product IN (SELECT product FROM bundles) THEN 'no_items'
            ELSE 'unknown_product' END AS reason,
       min(product_title) AS title, count(*) AS sales, coalesce(sum(net_amount), 0) AS net_sales,
       min(filedate) AS first_filedate, max(filedate) AS last_filedate
FROM parents ANTI JOIN lines USING (product) GROUP BY account, product
