SELECT * FROM storefront_sales ANTI JOIN batch_parents USING (recordseq)
