SELECT * FROM storefront_sales SEMI JOIN batch_parents USING (recordseq)
