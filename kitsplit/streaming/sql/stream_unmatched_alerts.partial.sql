SELECT product, count(*) AS sales, coalesce(sum(net_amount), 0) AS net_sales, min(day) AS first_day
FROM parents ANTI JOIN lines USING (product) WHERE product IS NOT NULL GROUP BY ALL
