WITH moments AS (
    SELECT *, if(entry_kind = 'remove', NULL, [bundle_price]) AS offer
    FROM entries
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY product, variant, effective_at)),
changes AS (
    SELECT * FROM moments
    QUALIFY offer IS DISTINCT FROM
        lag(offer) OVER (PARTITION BY product, variant ORDER BY effective_at)),
periods AS (
    SELECT *,
           lead(effective_at) OVER (PARTITION BY product, variant ORDER BY effective_at) AS valid_to
    FROM changes)
SELECT product AS bundle_upc, variant AS bundle_variant,
       row_number() OVER (PARTITION BY product, variant ORDER BY effective_at)::INTEGER AS version,
       effective_at AS valid_from, valid_to, bundle_price, entry_id
FROM periods
WHERE offer IS NOT NULL
