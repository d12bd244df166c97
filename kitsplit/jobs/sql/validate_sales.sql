WITH exact AS (
    SELECT recordseq, filedate, account, day, (fix_upc = variant_id) IS TRUE AS is_child,
           COLUMNS('_sales$|_quantity$|^(discounts|returns|shipping|taxes)$')
               ::VARCHAR::DECIMAL(38, 4)
    FROM sales),
checks(recordseq, rule, difference, is_child, broken) AS (
    SELECT recordseq, 'net_mismatch', net_sales - (gross_sales + discounts + returns) AS gap,
           is_child, abs(gap) > 0.01 FROM exact
    UNION ALL
    SELECT recordseq, 'total_mismatch', total_sales - (net_sales + shipping + taxes) AS gap,
           is_child, abs(gap) > 0.01 FROM exact
    UNION ALL
    SELECT recordseq, 'quantity_mismatch',
           net_quantity - (ordered_item_quantity + returned_item_quantity) AS gap,
           is_child, gap != 0 FROM exact
    UNION ALL
    SELECT recordseq, 'no_batch', NULL, is_child,
           filedate IS NULL OR account IS NULL OR account = '' FROM exact
    UNION ALL
    SELECT recordseq, 'no_day', NULL, is_child, day IS NULL FROM exact
    UNION ALL
    SELECT recordseq, 'no_amount', NULL, is_child, net_sales IS NULL FROM exact)
SELECT * EXCLUDE (broken) FROM checks WHERE broken
