SELECT product, (product IN (SELECT product FROM bundles)) IS TRUE AS catalogued,
       bool_or(product_title ILIKE '%bundle%') IS TRUE AS has_keyword,
       min(recordseq) % 5 = 0 AS held_out
FROM sales WHERE product IS NOT NULL AND fix_upc IS NULL GROUP BY product
