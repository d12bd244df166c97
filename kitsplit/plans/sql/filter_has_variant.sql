SELECT recordseq, filedate, accountname, product_title, variant_title
FROM sales WHERE variant_title IS NOT NULL
