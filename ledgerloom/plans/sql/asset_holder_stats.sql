WITH h AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr, assetid ORDER BY cdc_lsn DESC) AS _rn FROM ledger_holding) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT assetid, count(*) FILTER (WHERE NOT deleted AND amount > 0) AS holders, sum(CAST(amount AS DECIMAL(38,0))) FILTER (WHERE NOT deleted AND amount > 0) AS total_amount, max(amount) FILTER (WHERE NOT deleted AND amount > 0) AS max_amount, count(*) FILTER (WHERE NOT deleted AND frozen) AS frozen_holdings FROM h GROUP BY assetid
