WITH priced AS (
    SELECT *, quantile_disc(item_amount, 0.5) OVER (PARTITION BY item_upc) AS middle
    FROM items WHERE item_upc IS NOT NULL AND item_amount IS NOT NULL)
SELECT item_upc, count(*) AS item_rows, count(DISTINCT item_amount) AS distinct_prices,
       min(item_amount) AS min_price, min(middle) AS median_price, max(item_amount) AS max_price,
       first(bundle_item_id ORDER BY abs(item_amount - middle) DESC, bundle_item_id)
           AS worst_item_id
FROM priced GROUP BY item_upc HAVING distinct_prices > 1
