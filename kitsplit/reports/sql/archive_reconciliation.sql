WITH per_key AS (
    SELECT filedate, account, recordseq, count(*) AS n, max(amount) AS amount,
           count(*) FILTER (variant IN (SELECT item_upc FROM items)) AS resplit
    FROM archive GROUP BY ALL),
batches AS (
    SELECT filedate, account, sum(n)::BIGINT AS archive_rows, count(recordseq) AS archived_sales,
           coalesce(sum(amount) FILTER (recordseq IS NOT NULL), 0) AS archived_amount,
           count(*) FILTER (recordseq IN (SELECT recordseq FROM sales)) AS still_in_sales,
           sum(resplit)::BIGINT AS resplit_rows
    FROM per_key GROUP BY ALL)
SELECT b.*, count(s.recordseq) AS child_rows, coalesce(sum(net_amount), 0) AS child_amount
FROM batches b
LEFT JOIN (FROM sales WHERE is_item_row) s
    ON s.filedate IS NOT DISTINCT FROM b.filedate AND s.account IS NOT DISTINCT FROM b.account
GROUP BY ALL
