WITH earned AS (
    SELECT account, item_upc, round(coalesce(sum(net_sales * weight), 0), 6) AS revenue,
           coalesce(sum(net_quantity), 0)::BIGINT AS units, count(DISTINCT bundle_id) AS bundles
    FROM parent_items WHERE account IS NOT NULL AND item_upc IS NOT NULL GROUP BY ALL)
SELECT account,
       row_number() OVER (PARTITION BY account ORDER BY revenue DESC, item_upc)::INTEGER AS rank,
       item_upc, revenue, units, bundles
FROM earned QUALIFY rank <= 10
