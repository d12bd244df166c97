WITH newest AS (
    SELECT * FROM file_lines
    QUALIFY received_at = max(received_at) OVER (PARTITION BY filedate, account)),
delivered AS (
    SELECT filedate, account, count(*) FILTER (verdict = 'accepted') AS n,
           coalesce(sum(net_amount) FILTER (verdict = 'accepted'), 0) AS net
    FROM newest GROUP BY ALL),
stored AS (SELECT filedate, account, count(*) AS n, sum(net_amount) AS net FROM sales GROUP BY ALL)
SELECT filedate, account,
       CASE WHEN d.n IS NULL THEN 'kept' WHEN s.n IS NULL THEN 'added' ELSE 'replaced' END
           AS action,
       coalesce(s.n, 0) AS rows_before, coalesce(d.n, s.n) AS rows_after,
       coalesce(d.net, s.net, 0) AS net_sales
FROM stored s FULL JOIN delivered d USING (filedate, account)
WHERE filedate IS NOT NULL AND account IS NOT NULL
