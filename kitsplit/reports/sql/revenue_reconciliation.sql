WITH marked AS (
    SELECT *, is_bundle AND filedate IS NOT NULL AND account IS NOT NULL AS is_parent,
           taxes::VARCHAR::DECIMAL(38, 4) AS tax
    FROM sales),
rows AS (
    SELECT marked.*, bundle_item_id, if(is_parent, item_amount, net_amount) AS booked,
           row_number() OVER (PARTITION BY recordseq) = 1 AS once
    FROM marked LEFT JOIN lines ON is_parent AND marked.product = lines.product)
SELECT filedate, account, count(*) FILTER (once AND is_parent) AS parents,
       count(*) FILTER (once) AS rows_before, count(*) AS rows_after,
       coalesce(sum(net_amount) FILTER (once), 0) AS net_before,
       coalesce(sum(booked), 0) AS net_after,
       coalesce(sum(net_amount) FILTER (is_parent AND bundle_item_id IS NULL), 0) AS net_lost,
       coalesce(sum(tax) FILTER (once), 0) AS taxes_before, coalesce(sum(tax), 0) AS taxes_after,
       coalesce(sum(net_quantity) FILTER (once), 0)::BIGINT AS quantity_before,
       coalesce(sum(net_quantity), 0)::BIGINT AS quantity_after
FROM rows GROUP BY ALL
