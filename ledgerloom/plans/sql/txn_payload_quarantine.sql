WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT round, intra, txid, cdc_lsn, txn, CASE WHEN NOT coalesce(json_valid(txn), false) OR json_type(txn) <> 'OBJECT' THEN 'invalid_json' ELSE 'missing_txn' END AS reason FROM cur_txn WHERE NOT coalesce(json_valid(txn), false) OR json_type(txn) <> 'OBJECT' OR json_type(txn, '$.txn') IS DISTINCT FROM 'OBJECT'
