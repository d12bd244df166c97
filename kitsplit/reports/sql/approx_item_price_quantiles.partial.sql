SELECT item_upc, count(*) AS observations
FROM parent_items
WHERE net_quantity > 0 AND net_sales * weight IS NOT NULL AND item_upc IS NOT NULL GROUP BY ALL
