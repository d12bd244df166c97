SELECT bundle_id, * EXCLUDE (bundle_id) FROM bundle_item JOIN bundle USING (bundle_id)
