SELECT order_key AS order_id, variant AS variant_id,
       coalesce(sum(ordered_item_quantity), 0)::BIGINT AS ordered_units,
       -coalesce(sum(returned_item_quantity), 0)::BIGINT AS returned_units,
       coalesce(sum(net_amount), 0) AS balance,
       if(ordered_units <= 0, 'no_order',
          ['some', 'full', 'over'][sign(returned_units - ordered_units) + 2]) AS status,
       max(day) AS last_day
FROM parents WHERE order_key IS NOT NULL AND variant IS NOT NULL
GROUP BY order_key, variant HAVING returned_units > 0
