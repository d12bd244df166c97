SELECT recordseq, 207::BIGINT AS distributorid, 1::BIGINT AS formattypeid, filedate, product_id,
       variant_id, variant_title AS variant_type, product_title AS description,
       net_amount::DECIMAL(18, 4) AS amount, amount AS amountusd, net_quantity AS quantity,
       accountname
FROM sales WHERE is_bundle
