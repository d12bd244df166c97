-- The true counts, which the sketches equal as long as they hold every order.
SELECT (2 - grouping(account) - grouping(item_upc))::INTEGER AS level, account, item_upc,
       count(DISTINCT order_id) AS order_count
FROM parent_items WHERE account IS NOT NULL AND order_id IS NOT NULL AND item_upc IS NOT NULL
GROUP BY ROLLUP (account, item_upc)
