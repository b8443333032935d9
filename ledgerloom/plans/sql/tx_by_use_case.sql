WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT CASE typeenum WHEN 1 THEN 'payment' WHEN 2 THEN 'keyreg' WHEN 3 THEN 'assetconfig' WHEN 4 THEN 'assettransfer' WHEN 5 THEN 'assetfreeze' WHEN 6 THEN 'application' END AS usecase, count(*) AS count, (SELECT max(round) FROM cur_txn) AS CreationRound FROM cur_txn GROUP BY 1
