SELECT * EXCLUDE (createdate, createuser), false AS is_new FROM bundle_archive
UNION ALL BY NAME
SELECT recordseq, filedate, product_id, variant_id, accountname, true AS is_new,
       207 AS distributorid, 1 AS formattypeid, variant_title AS variant_type,
       product_title AS description, net_quantity AS quantity,
       net_amount::DECIMAL(18, 4) AS amount, amount AS amountusd
FROM batch_parents
