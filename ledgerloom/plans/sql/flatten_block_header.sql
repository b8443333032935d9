WITH blk AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round ORDER BY cdc_lsn DESC) AS _rn FROM ledger_block) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT round, realtime, rewardslevel, json_extract_string(j, '$.gh') AS gh, TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) AS ts, json_extract_string(j, '$.gen') AS gen, TRY_CAST(json_extract_string(j, '$.rnd') AS BIGINT) AS rnd, json_extract_string(j, '$.rwd') AS rwd, json_extract_string(j, '$.txn') AS txn, TRY_CAST(json_extract_string(j, '$.earn') AS BIGINT) AS earn, TRY_CAST(json_extract_string(j, '$.frac') AS BIGINT) AS frac, json_extract_string(j, '$.prev') AS prev, TRY_CAST(json_extract_string(j, '$.rate') AS BIGINT) AS rate, json_extract_string(j, '$.seed') AS seed, json_extract_string(j, '$.proto') AS proto, TRY_CAST(json_extract_string(j, '$.rwcalr') AS BIGINT) AS rwcalr FROM (SELECT *, CASE WHEN json_valid(header) THEN header END AS j FROM blk)
