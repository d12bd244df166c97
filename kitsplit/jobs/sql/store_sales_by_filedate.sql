SELECT filedate, accountname, count(*) AS sales,
       min(recordseq) AS min_recordseq, max(recordseq) AS max_recordseq,
       count(*) FILTER (variant_title IS NULL) AS null_variant_titles,
       count(*) FILTER (variant_title = '') AS empty_variant_titles,
       coalesce(sum(net_amount), 0) AS net_sales
FROM sales GROUP BY ALL
