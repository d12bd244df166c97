WITH weekly AS (
    SELECT item_upc, date_trunc('week', day)::DATE AS week,
           coalesce(sum(net_quantity), 0)::BIGINT AS units
    FROM parent_items WHERE day IS NOT NULL AND item_upc IS NOT NULL GROUP BY ALL)
SELECT item_upc, a.week, a.units,
       coalesce(sum(b.units) FILTER (b.week = a.week - 7), 0)::BIGINT AS previous_units,
       (sum(b.units) FILTER (b.week >= a.week - 21))::BIGINT AS four_week_units,
       sum(b.units)::BIGINT AS units_to_date
FROM weekly a JOIN weekly b USING (item_upc) WHERE b.week <= a.week GROUP BY ALL
