WITH shares AS (
    SELECT *, regexp_matches(lower(bundle_item_name), '-(cd|lp|cassette|download)[ \t]*$') IS TRUE
                  AS is_music
    FROM parents LEFT JOIN (FROM variant_items WHERE weight IS NOT NULL) USING (product, variant))
SELECT filedate, account, count(DISTINCT recordseq) AS parents,
       round(coalesce(sum(net_sales * weight) FILTER (is_music), 0), 6) AS music_revenue,
       round(coalesce(sum(net_sales * weight) FILTER (NOT is_music), 0), 6) AS merch_revenue,
       round(coalesce(sum(net_sales) FILTER (weight IS NULL), 0), 6) AS unallocated
FROM shares GROUP BY ALL
