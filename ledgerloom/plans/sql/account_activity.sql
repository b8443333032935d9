WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
flat AS (SELECT round, json_extract_string(j, '$.txn.snd') AS txn_snd, json_extract_string(j, '$.txn.rcv') AS txn_rcv, json_extract_string(j, '$.txn.arcv') AS txn_arcv FROM (SELECT *, CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn)),
blk AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round ORDER BY cdc_lsn DESC) AS _rn FROM ledger_block) WHERE _rn = 1 AND cdc_op <> 'd'),
roles AS (SELECT round, txn_snd AS account, true AS sent FROM flat WHERE txn_snd IS NOT NULL
          UNION ALL SELECT round, coalesce(txn_rcv, txn_arcv) AS account, false AS sent FROM flat WHERE coalesce(txn_rcv, txn_arcv) IS NOT NULL)
SELECT r.account, CAST(DATE '1970-01-01' + CAST(floor(b.realtime / 86400) AS INTEGER) AS DATE) AS day,
       count(*) FILTER (WHERE r.sent) AS sent, count(*) FILTER (WHERE NOT r.sent) AS received
FROM roles r JOIN blk b ON b.round = r.round
GROUP BY r.account, day
