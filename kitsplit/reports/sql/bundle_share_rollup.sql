WITH rows AS (
    SELECT account, lower(rtrim(shipping_country, ' ')) AS country, order_id, net_amount,
           is_bundle AND fix_upc IS NULL AS is_parent
    FROM sales)
SELECT (2 - grouping(account) - grouping(country))::INTEGER AS level, account, country,
       count(*) AS sales, count(*) FILTER (is_parent) AS bundle_sales,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (is_parent) AS bundle_orders,
       coalesce(sum(net_amount), 0) AS net_sales,
       coalesce(sum(net_amount) FILTER (is_parent), 0) AS bundle_net_sales,
       bundle_net_sales / nullif(net_sales, 0) AS bundle_share
FROM rows GROUP BY ROLLUP (account, country)
