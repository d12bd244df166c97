SELECT day::DATE AS sale_date, item_upc, count(*) AS lines,
       coalesce(sum(net_quantity), 0)::BIGINT AS units,
       round(coalesce(sum(net_sales * weight), 0), 6) AS revenue
FROM parent_items WHERE day IS NOT NULL AND item_upc IS NOT NULL GROUP BY ALL
