WITH in_force AS (
    SELECT recordseq, entry_id, bundle_price
    FROM parents JOIN entries USING (product, variant)
    WHERE effective_at <= day
    QUALIFY row_number() OVER (
        PARTITION BY recordseq ORDER BY effective_at DESC, entry_id DESC) = 1)
SELECT recordseq, position, entry_id, item_upc, weight * bundle_price AS line_price
FROM in_force JOIN entry_items USING (entry_id)
