SELECT file_name, count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_shape') AS bad_shape,
       count(*) FILTER (verdict = 'bad_value') AS bad_value,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       coalesce(sum(net_amount) FILTER (verdict = 'accepted'), 0) AS net_sales
FROM file_lines GROUP BY ALL
