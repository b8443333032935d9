WITH acc AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_account) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT addr AS Address, microalgos / 1000000.0 AS Algos, microalgos * 100.0 / (SELECT sum(microalgos) FROM acc) AS Proportion FROM acc ORDER BY microalgos DESC, addr LIMIT 10
