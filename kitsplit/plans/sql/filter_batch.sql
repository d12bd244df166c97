SELECT * FROM storefront_sales SEMI JOIN (FROM sales WHERE in_batch) USING (recordseq)
