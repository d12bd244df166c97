SELECT accountname, count(*) AS sales, account, (account = 'korvelle') IS TRUE AS matches
FROM sales GROUP BY ALL
