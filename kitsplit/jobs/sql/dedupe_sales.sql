WITH rows AS (
    SELECT recordseq, filedate, accountname, createdate, net_sales,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (recordseq, createdate)))) AS content
    FROM storefront_sales)
SELECT recordseq,
       first(recordseq) OVER (PARTITION BY content ORDER BY createdate NULLS LAST, recordseq)
           AS kept_recordseq,
       filedate, accountname, createdate, net_sales
FROM rows
QUALIFY rank() OVER (PARTITION BY content ORDER BY createdate NULLS LAST) > 1
