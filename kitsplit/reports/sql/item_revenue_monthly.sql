WITH credits AS (
    SELECT account, date_trunc('month', day)::DATE AS month, net_quantity, net_sales, weight,
           bundle_id IS NOT NULL AS bundled,
           if(bundled, item_upc, lower(rtrim(coalesce(fix_upc, variant_sku), ' '))) AS code
    FROM sales s
    LEFT JOIN (FROM variant_items WHERE item_total != 0) i
        ON s.product = i.product AND s.variant = i.variant AND is_bundle AND fix_upc IS NULL)
SELECT account, month, code AS item_upc,
       coalesce(sum(net_quantity) FILTER (bundled), 0)::BIGINT AS bundled_units,
       round(coalesce(sum(net_sales * weight), 0), 6) AS bundled_revenue,
       coalesce(sum(net_quantity) FILTER (NOT bundled), 0)::BIGINT AS direct_units,
       round(coalesce(sum(net_sales) FILTER (NOT bundled), 0), 6) AS direct_revenue
FROM credits GROUP BY ALL
