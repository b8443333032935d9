WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
payload AS (SELECT CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn WHERE typeenum = 1),
pay AS (SELECT json_extract_string(j, '$.txn.snd') AS src, json_extract_string(j, '$.txn.rcv') AS dst,
               coalesce(TRY_CAST(json_extract_string(j, '$.txn.amt') AS BIGINT), 0) AS amount,
               coalesce(TRY_CAST(json_extract_string(j, '$.txn.fee') AS BIGINT), 0) AS fee FROM payload),
sides AS (
  SELECT src AS account, amount AS sent, 0 AS received, fee AS fees, 1 AS n_sent, 0 AS n_received FROM pay WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL SELECT dst, 0, amount, 0, 0, 1 FROM pay WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT account, sum(sent) AS sent, sum(received) AS received, sum(fees) AS fees, sum(n_sent) AS n_sent, sum(n_received) AS n_received
FROM sides GROUP BY account
