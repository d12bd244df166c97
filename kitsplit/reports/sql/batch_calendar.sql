WITH filed AS (
    SELECT *, date_trunc('month', filedate)::DATE AS month
    FROM sales WHERE filedate IS NOT NULL AND account IS NOT NULL),
expected AS (
    SELECT account,
           unnest(generate_series(min(month), (SELECT max(month) FROM filed), INTERVAL 1 MONTH))
               ::DATE AS month
    FROM filed GROUP BY account),
archived AS (
    SELECT DISTINCT account, date_trunc('month', filedate)::DATE AS month, 'archived' AS state
    FROM archive)
SELECT account, month, if(count(recordseq) = 0, 'missing', coalesce(state, 'pending')) AS status,
       count(recordseq) AS sales, count(DISTINCT accountname) AS spellings,
       count(DISTINCT createdate) AS loads, count(*) FILTER (day < month) AS late_sales,
       coalesce(sum(net_amount) FILTER (day < month), 0) AS late_amount
FROM expected LEFT JOIN filed USING (account, month) LEFT JOIN archived USING (account, month)
GROUP BY account, month, state
