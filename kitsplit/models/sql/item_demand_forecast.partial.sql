SELECT item_upc,
       coalesce(sum(ordered_item_quantity) FILTER (day < '2023-12-01'), 0)::BIGINT AS past_units,
       coalesce(sum(ordered_item_quantity) FILTER (date_trunc('month', day) = '2023-12-01'), 0)
           ::BIGINT AS actual_units
FROM parent_items WHERE item_upc IS NOT NULL GROUP BY ALL HAVING min(day) < '2023-12-01'
