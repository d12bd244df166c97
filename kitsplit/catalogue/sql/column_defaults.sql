SELECT entry_id, bundle_dist_id, bundle_dist_name,
       if(acct_omitted, 'N/A', bundle_dist_acct) AS bundle_dist_acct
FROM typed_entries
