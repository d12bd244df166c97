SELECT recordseq, 207::BIGINT AS distributorid, 1::BIGINT AS formattypeid,
       net_amount::DECIMAL(18, 4) AS amount, amount AS amountusd, net_quantity AS quantity
FROM sales WHERE is_bundle
