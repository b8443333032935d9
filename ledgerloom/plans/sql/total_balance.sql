WITH acc AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_account) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT sum(CAST(microalgos AS DECIMAL(38,0))) AS totalMicroAlgos, sum(microalgos)::DOUBLE / 1000000 AS totalAlgos, count(*) AS totalAccounts, max(created_at) AS CreationRound FROM acc
