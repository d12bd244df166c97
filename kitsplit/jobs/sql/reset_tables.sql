WITH described AS (
    SELECT 'bundle' AS table_name, (SELECT count(*) FROM bundle) AS rows_before
    UNION ALL SELECT 'bundle_item', count(*) FROM bundle_item
    UNION ALL SELECT 'bundle_distributor', count(*) FROM bundle_distributor
    UNION ALL SELECT 'bundle_archive', count(*) FROM bundle_archive)
SELECT table_name, column_name, ordinal_position::INTEGER AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       table_name || '_id' = column_name AS is_identity,
       CASE column_name WHEN 'bundle_dist_acct' THEN 'N/A' WHEN 'accountname' THEN 'N/A'
            WHEN 'createdate' THEN 'now' WHEN 'createuser' THEN 'user' END AS default_rule,
       rows_before, 0::BIGINT AS rows_after
FROM described JOIN information_schema.columns USING (table_name)
