SELECT bundle_id, bundle_item_id, count(*) AS paths, min(len(path))::INTEGER AS depth,
       sum(weight) AS weight, sum(weight) * min(bundle_price) AS line_price,
       bool_or(inner_id IS NOT NULL) AS cyclic
FROM final_items JOIN bundle USING (bundle_id) GROUP BY bundle_id, bundle_item_id
