WITH h AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr, assetid ORDER BY cdc_lsn DESC) AS _rn FROM ledger_holding) WHERE _rn = 1 AND cdc_op <> 'd'),
held AS (SELECT assetid, addr, CAST(amount AS DECIMAL(38,0)) AS amount FROM h WHERE NOT deleted AND amount > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY assetid ORDER BY amount DESC, addr) AS r FROM held)
SELECT assetid, count(*) AS holders, sum(amount) AS total_amount, sum(amount) FILTER (WHERE r <= 10) AS top_amount,
       CAST(sum(amount) FILTER (WHERE r <= 10) AS DOUBLE) * 100.0 / CAST(sum(amount) AS DOUBLE) AS top_percent
FROM ranked GROUP BY assetid
