WITH replaced AS (
    SELECT DISTINCT recordseq, filedate, account, product, variant, amount
    FROM archive ANTI JOIN sales USING (recordseq) WHERE recordseq IS NOT NULL),
sides AS (
    SELECT filedate, account, item_upc, coalesce(amount * weight, 0) AS earned, 0 AS net
    FROM replaced JOIN variant_items USING (product, variant)
    UNION ALL
    SELECT filedate, account, variant, 0, coalesce(net_sales, 0) FROM sales WHERE is_item_row)
SELECT filedate, account, item_upc, round(sum(net), 6) AS booked,
       round(sum(earned), 6) AS weighted, round(sum(earned) - sum(net), 6) AS adjustment
FROM sides GROUP BY ALL
