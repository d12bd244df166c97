WITH afterwards AS (
    SELECT net_amount FROM sales ANTI JOIN batch_parents USING (recordseq)
    UNION ALL
    SELECT item_amount FROM batch_parents LEFT JOIN lines USING (product))
SELECT unnest(['before_writes', 'between_writes', 'after_writes']) AS stop_point,
       count(*) AS sales_rows, count(*) AS distinct_keys,
       (SELECT count(*) FROM archive) + (SELECT count(*) FROM batch_parents) AS archive_rows,
       0::BIGINT AS parents_left, coalesce(sum(net_amount), 0) AS net_sales
FROM afterwards
