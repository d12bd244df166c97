SELECT recordseq, filedate, accountname, product_title, variant_title
FROM sales SEMI JOIN archive USING (recordseq)
