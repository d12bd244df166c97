SELECT r.recordseq AS return_recordseq, r.filedate AS return_filedate, r.net_sales AS refund,
       s.recordseq AS sale_recordseq, s.filedate AS sale_filedate,
       (r.day::DATE - s.day::DATE)::INTEGER AS days_to_return
FROM (FROM parents WHERE kind = 'return') r
LEFT JOIN (FROM parents WHERE kind = 'order') s
    ON s.account = r.account AND s.order_key = r.order_key AND s.variant = r.variant
   AND s.day <= r.day
QUALIFY row_number() OVER (PARTITION BY r.recordseq ORDER BY s.day DESC, s.recordseq) = 1
