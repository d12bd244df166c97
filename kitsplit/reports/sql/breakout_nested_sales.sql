SELECT filedate, item_upc, coalesce(sum(net_quantity), 0)::BIGINT AS units,
       round(coalesce(sum(net_sales * weight), 0), 6) AS revenue
FROM parents JOIN variant_bundles USING (product, variant) JOIN final_items USING (bundle_id)
GROUP BY ALL
