WITH RECURSIVE codes AS (
    SELECT DISTINCT bundle_id, item_upc FROM items JOIN bundle USING (bundle_id)),
links AS (
    SELECT DISTINCT a.bundle_id, b.bundle_id AS other FROM codes a JOIN codes b USING (item_upc)),
reached(bundle_id, origin) AS (
    SELECT bundle_id, bundle_id FROM bundle
    UNION
    SELECT other, origin FROM reached JOIN links USING (bundle_id) WHERE origin < other),
members AS (SELECT bundle_id, min(origin) AS family_id FROM reached GROUP BY ALL)
SELECT * FROM members JOIN (
    SELECT family_id, count(DISTINCT bundle_id) AS family_bundles,
           count(DISTINCT item_upc) AS family_items
    FROM members LEFT JOIN codes USING (bundle_id) GROUP BY ALL) USING (family_id)
