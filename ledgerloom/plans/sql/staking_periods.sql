WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_block AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round ORDER BY cdc_lsn DESC) AS _rn FROM ledger_block) WHERE _rn = 1 AND cdc_op <> 'd'),
payload AS (SELECT round, intra, CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn),
regs AS (
  SELECT json_extract_string(j, '$.txn.snd') AS account, p.round, p.intra, b.round AS effective, b.realtime,
         TRY_CAST(json_extract_string(j, '$.txn.votefst') AS BIGINT) IS NOT NULL AS online
  FROM payload p JOIN cur_block b ON b.round = p.round + 320
  WHERE json_extract_string(j, '$.txn.type') = 'keyreg' AND json_extract_string(j, '$.txn.snd') IS NOT NULL),
marked AS (SELECT *, coalesce(lag(online) OVER (PARTITION BY account ORDER BY round, intra), false) AS was_online FROM regs),
numbered AS (
  SELECT *, count(*) FILTER (WHERE online AND NOT was_online) OVER (PARTITION BY account ORDER BY round, intra) AS period
  FROM marked WHERE online OR was_online)
SELECT account, min(effective) FILTER (WHERE online) AS start_round,
       CAST(arg_min(intra, (round, intra)) AS BIGINT) AS start_intra, arg_min(realtime, (round, intra)) AS start_time,
       max(effective) FILTER (WHERE NOT online) AS end_round, max(realtime) FILTER (WHERE NOT online) AS end_time,
       count(*) FILTER (WHERE online) - 1 AS renewals
FROM numbered GROUP BY account, period
