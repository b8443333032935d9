WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_block AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round ORDER BY cdc_lsn DESC) AS _rn FROM ledger_block) WHERE _rn = 1 AND cdc_op <> 'd'),
payload AS (SELECT round, intra, CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn WHERE typeenum = 1),
pay AS (SELECT round, intra, json_extract_string(j, '$.txn.snd') AS src, json_extract_string(j, '$.txn.rcv') AS dst,
               TRY_CAST(json_extract_string(j, '$.txn.amt') AS BIGINT) AS amount
        FROM payload WHERE src IS NOT NULL AND dst IS NOT NULL),
timed AS (SELECT pay.*, b.realtime FROM pay LEFT JOIN cur_block b USING (round)),
asked AS (SELECT src AS addr, realtime FROM timed UNION SELECT dst, realtime FROM timed),
owned AS (
  SELECT q.addr, q.realtime, arg_max(CASE WHEN a.cdc_op = 'd' THEN -1 ELSE a.microalgos END, a.cdc_lsn) AS balance
  FROM asked q JOIN ledger_account a ON a.addr = q.addr AND epoch_us(a.cdc_ts) <= q.realtime * 1000000
  GROUP BY q.addr, q.realtime)
SELECT t.round AS "blockNumber", CAST(t.intra AS BIGINT) AS "intraBlockTxNumber", t.src, t.dst, t.amount,
       nullif(s.balance, -1) AS src_balance, nullif(d.balance, -1) AS dst_balance
FROM timed t
LEFT JOIN owned s ON s.addr = t.src AND s.realtime = t.realtime
LEFT JOIN owned d ON d.addr = t.dst AND d.realtime = t.realtime
