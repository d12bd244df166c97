WITH unknown AS (
    SELECT product, product_title AS title
    FROM parents ANTI JOIN bundles USING (product) WHERE product IS NOT NULL
    GROUP BY product, title
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, title) = 1),
texts AS (
    SELECT text,
           list_distinct([lower(w) FOR w IN regexp_extract_all(text, '[\p{L}\p{N}]+')]) AS words
    FROM (SELECT title AS text FROM unknown UNION SELECT bundle_name FROM bundle))
SELECT product, title, bundle_id,
       len(list_intersect(t.words, n.words)) / len(list_distinct(t.words || n.words)) AS similarity
FROM unknown JOIN texts t ON t.text = title, bundle JOIN texts n ON n.text = bundle_name
WHERE similarity >= 0.7
QUALIFY row_number() OVER (PARTITION BY product ORDER BY similarity DESC, bundle_id) = 1
