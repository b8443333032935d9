WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
payload AS (SELECT round, intra, CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn),
regs AS (
  SELECT json_extract_string(j, '$.txn.snd') AS account, round, CAST(intra AS BIGINT) AS intra,
         TRY_CAST(json_extract_string(j, '$.txn.votefst') AS BIGINT) IS NOT NULL AS online,
         TRY_CAST(json_extract_string(j, '$.txn.votelst') AS BIGINT) AS last_round
  FROM payload WHERE json_extract_string(j, '$.txn.type') = 'keyreg' AND json_extract_string(j, '$.txn.snd') IS NOT NULL),
followed AS (
  SELECT *, lead(round) OVER w + 320 AS next_round, lead(online) OVER w AS next_online
  FROM regs WINDOW w AS (PARTITION BY account ORDER BY round, intra)),
judged AS (
  SELECT *, CASE WHEN next_round <= coalesce(last_round, next_round) THEN CASE WHEN next_online THEN 'renewed' ELSE 'offline' END
                 WHEN last_round < (SELECT max(round) FROM cur_txn) THEN 'expired' ELSE 'valid' END AS outcome
  FROM followed WHERE online)
SELECT account, round, intra, last_round, outcome,
       CASE outcome WHEN 'valid' THEN NULL WHEN 'expired' THEN last_round ELSE next_round END AS end_round
FROM judged
