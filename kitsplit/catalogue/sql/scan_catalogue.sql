SELECT 'bundle' AS table_name, * FROM bundle
UNION ALL BY NAME SELECT 'bundle_item' AS table_name, * FROM bundle_item
UNION ALL BY NAME SELECT 'bundle_distributor' AS table_name, * FROM bundle_distributor
