SELECT *, if(recordseq IS NULL, 1, count(*) OVER repeats) AS copies
FROM bundle_archive
WINDOW repeats AS (
    PARTITION BY recordseq, filedate, accountname, product_id, variant_id, variant_type,
                 description, quantity, amount, amountusd, distributorid, formattypeid)
QUALIFY recordseq IS NULL
    OR row_number() OVER (repeats ORDER BY createdate NULLS LAST, createuser NULLS LAST) = 1
