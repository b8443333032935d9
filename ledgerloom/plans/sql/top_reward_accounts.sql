WITH acc AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_account) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT addr, lower(hex(from_base64(addr))) AS addr_hex, rewards_total / 1000000.0 AS coins FROM acc WHERE rewards_total = (SELECT max(rewards_total) FROM acc)
