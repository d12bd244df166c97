SELECT recordseq,
       EXISTS (FROM parents r
               WHERE r.kind = 'return' AND r.order_key = s.order_key AND r.variant = s.variant
                 AND r.day::DATE - s.day::DATE BETWEEN 0 AND 60) AS returned
FROM parents s
WHERE kind = 'order' AND order_id IS NOT NULL AND variant IS NOT NULL
  AND day::DATE BETWEEN '2023-08-01' AND '2023-10-31'
