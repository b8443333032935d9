WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
v AS (SELECT round, intra, json_extract_string(j, '$.txn.snd') AS snd, json_extract_string(j, '$.txn.rcv') AS rcv, TRY_CAST(json_extract_string(j, '$.txn.amt') AS BIGINT) AS amt FROM (SELECT *, CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn))
SELECT * FROM v WHERE snd IS NOT NULL AND rcv IS NOT NULL
