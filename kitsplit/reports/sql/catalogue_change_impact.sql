WITH sides AS (
    SELECT product, variant, item_upc, weight, false AS proposed
    FROM latest_entries JOIN variant_items USING (product, variant)
    UNION ALL
    SELECT product, variant, lower(rtrim(item_upc, ' ')), weight, true
    FROM latest_entries JOIN entry_items USING (entry_id))
SELECT item_upc, count(DISTINCT (product, variant)) AS variants,
       round(coalesce(sum(net_sales * weight) FILTER (NOT proposed), 0), 6) AS current_revenue,
       round(coalesce(sum(net_sales * weight) FILTER (proposed), 0), 6) AS proposed_revenue
FROM parents JOIN sides USING (product, variant) GROUP BY ALL
