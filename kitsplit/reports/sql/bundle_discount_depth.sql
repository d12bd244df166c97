WITH paid AS (
    SELECT bundle_id, sum(net_quantity) AS quantity, sum(net_sales) / quantity AS paid_per_unit
    FROM parents JOIN variant_bundles USING (product, variant)
    WHERE net_quantity > 0 AND net_sales IS NOT NULL GROUP BY bundle_id)
SELECT DISTINCT bundle_id, item_total, bundle_price, coalesce(quantity, 0)::BIGINT AS units,
       paid_per_unit, bundle_price / item_total AS list_ratio,
       paid_per_unit / item_total AS paid_ratio
FROM items JOIN bundle USING (bundle_id) LEFT JOIN paid USING (bundle_id) WHERE item_total > 0
