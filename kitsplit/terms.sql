-- Terms shared by the SQL statements of the queries (DuckDB dialect).
-- A double goes through VARCHAR on its way to DECIMAL so that its shortest form is rounded.
WITH
sales AS (
    SELECT *,
           lower(rtrim(accountname, ' ')) AS account,
           lower(rtrim(product_id, ' ')) AS product,
           lower(rtrim(variant_id, ' ')) AS variant,
           lower(rtrim(sale_kind, ' ')) AS kind,
           lower(rtrim(order_id, ' ')) AS order_key,
           net_sales::VARCHAR::DECIMAL(38, 4) AS net_amount,
           coalesce(lower(product_title) LIKE '%bundle%' AND variant_title IS NOT NULL, false)
               AS is_bundle,
           coalesce(lower(rtrim(fix_upc, ' ')) = variant, false) AS is_item_row,
           coalesce(filedate = DATE '2023-06-15' AND account = 'korvelle', false) AS in_batch
    FROM storefront_sales),
parents AS (SELECT * FROM sales WHERE is_bundle AND fix_upc IS NULL),
batch_parents AS (SELECT * FROM sales WHERE is_bundle AND in_batch),
archive AS (
    SELECT *,
           lower(rtrim(accountname, ' ')) AS account,
           lower(rtrim(product_id, ' ')) AS product,
           lower(rtrim(variant_id, ' ')) AS variant
    FROM bundle_archive),
bundles AS (
    SELECT *, lower(rtrim(bundle_upc, ' ')) AS product, lower(rtrim(bundle_variant, ' ')) AS variant
    FROM bundle),
items AS (
    SELECT *,
           lower(rtrim(bundle_item_upc, ' ')) AS item_upc,
           bundle_item_price::VARCHAR::DECIMAL(38, 4) AS item_amount,
           sum(bundle_item_price) OVER (PARTITION BY bundle_id) AS item_total,
           bundle_item_price / nullif(item_total, 0) AS weight
    FROM bundle_item),
lines AS (
    SELECT items.*, product, bundle_upc, bundle_price, weight * bundle_price AS line_price
    FROM items JOIN bundles USING (bundle_id) JOIN bundle_distributor USING (bundle_id)),
variant_bundles AS (
    SELECT product, variant, max(bundle_id) AS bundle_id FROM bundles GROUP BY ALL),
variant_items AS (SELECT * FROM variant_bundles JOIN items USING (bundle_id)),
parent_items AS (SELECT * FROM parents JOIN variant_items USING (product, variant)),
typed_entries AS (
    SELECT DISTINCT *,
           lower(rtrim(bundle_upc, ' ')) AS product,
           lower(rtrim(bundle_variant, ' ')) AS variant,
           coalesce(list_max([
               length(text) FOR text IN list_concat(
                   [bundle_upc, bundle_variant, bundle_size, bundle_name],
                   [bundle_dist_name, bundle_dist_acct],
                   [c.item_upc FOR c IN components],
                   [c.item_name FOR c IN components])]) > 255, false) AS too_long
    FROM catalogue_entry),
entries AS (
    SELECT * FROM typed_entries
    WHERE entry_kind IN ('add', 'change', 'remove')
      AND product IS NOT NULL AND variant IS NOT NULL),
latest_entries AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (
        PARTITION BY product, variant ORDER BY effective_at DESC, entry_id DESC) = 1),
entry_items AS (
    SELECT entry_id, position::INTEGER AS position, c.item_upc, c.item_name, c.item_price,
           c.item_price / nullif(sum(c.item_price) OVER (PARTITION BY entry_id), 0) AS weight
    FROM (SELECT entry_id, unnest(components) AS c, generate_subscripts(components, 1) AS position
          FROM typed_entries WHERE entry_kind != 'remove')),
file_lines AS (
    SELECT *,
           CASE WHEN line_no = 1 OR f IS NULL OR f = [''] THEN 'skipped'
                WHEN len(f) != 40 THEN 'bad_shape'
                WHEN (f[1] IN ('NULL', '')
                      OR strftime(try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%g'),
                                  '%Y-%m-%d %H:%M:%S.%g') = f[1])
                     AND list_bool_and([
                         regexp_full_match(f[i], 'NULL||-?[0-9]+([.][0-9]+)?')
                         FOR i IN [15, 30, 31, 32, 33, 35, 36, 37]])
                     AND list_bool_and([
                         f[i] IN ('NULL', '') OR regexp_full_match(f[i], '-?[0-9]+')
                             AND try_cast(f[i] AS INTEGER) IS NOT NULL
                         FOR i IN [34, 38, 39, 40]]) THEN 'accepted'
                ELSE 'bad_value' END AS verdict,
           try_cast(try_cast(f[33] AS DOUBLE)::VARCHAR AS DECIMAL(38, 4)) AS net_amount
    FROM (SELECT DISTINCT *, lower(rtrim(accountname, ' ')) AS account,
                 string_split(regexp_replace(raw_line, '\r$', ''), chr(9)) AS f
          FROM sales_export)),
nested_items AS (
    SELECT items.*, inner_id
    FROM items
    JOIN bundle USING (bundle_id)
    LEFT JOIN (SELECT product AS item_upc, max(bundle_id) AS inner_id
               FROM bundles SEMI JOIN items USING (bundle_id) GROUP BY ALL) USING (item_upc)),
final_items AS (
    WITH RECURSIVE walk AS (
        SELECT bundle_id, [bundle_id] AS path, bundle_item_id, item_upc, inner_id, weight
        FROM nested_items
        UNION ALL
        SELECT w.bundle_id, list_append(w.path, i.bundle_id), i.bundle_item_id, i.item_upc,
               i.inner_id, w.weight * i.weight
        FROM walk w JOIN nested_items i ON i.bundle_id = w.inner_id
        WHERE NOT list_contains(w.path, w.inner_id))
    SELECT * FROM walk WHERE inner_id IS NULL OR list_contains(path, inner_id))
