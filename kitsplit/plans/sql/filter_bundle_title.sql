SELECT recordseq, filedate, accountname, product_title, variant_title
FROM sales WHERE product_title ILIKE '%bundle%'
