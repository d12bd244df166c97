WITH RECURSIVE walk AS (
    SELECT bundle_id, inner_id, [inner_id] AS path FROM nested_items WHERE inner_id IS NOT NULL
    UNION
    SELECT w.bundle_id, i.inner_id, list_append(path, i.inner_id)
    FROM walk w JOIN nested_items i ON i.bundle_id = w.inner_id
    WHERE NOT list_contains(path, i.inner_id)),
holds AS (SELECT bundle_id, inner_id, min(len(path)) AS steps FROM walk GROUP BY ALL),
on_cycle AS (
    SELECT a.bundle_id, min(a.inner_id) AS cycle_id, count(*) AS cycle_size
    FROM holds a JOIN holds b ON a.inner_id = b.bundle_id AND b.inner_id = a.bundle_id
    GROUP BY ALL)
SELECT bundle_id, min(if(cycle_id IS NULL, steps, 0))::INTEGER AS steps_to_cycle,
       cycle_id, cycle_size
FROM holds LEFT JOIN on_cycle USING (bundle_id)
WHERE inner_id IN (SELECT bundle_id FROM on_cycle)
GROUP BY ALL
