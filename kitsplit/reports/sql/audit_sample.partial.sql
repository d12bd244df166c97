SELECT filedate, account, count(*) OVER batch AS batch_parents,
       batch_parents / least(batch_parents, 20) AS sample_weight
FROM parents WHERE filedate IS NOT NULL AND account IS NOT NULL
WINDOW batch AS (PARTITION BY filedate, account)
QUALIFY row_number() OVER batch <= 20
