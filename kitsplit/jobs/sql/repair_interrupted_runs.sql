WITH leftovers AS (
    SELECT *, bool_or(is_item_row OR product_title IS NULL AND total_sales IS NULL)
                  OVER (PARTITION BY filedate, account) AS is_split
    FROM sales
    QUALIFY recordseq IN (SELECT recordseq FROM archive))
SELECT recordseq, filedate, account, if(is_split, 'delete_only', 'split_and_delete') AS action,
       count(*) FILTER (NOT is_split) AS children_added, net_sales AS net_removed,
       coalesce(sum(bundle_item_price) FILTER (NOT is_split), 0) AS net_added
FROM leftovers LEFT JOIN lines USING (product) GROUP BY ALL
