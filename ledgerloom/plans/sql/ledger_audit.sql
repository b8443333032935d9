WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_block AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY round ORDER BY cdc_lsn DESC) AS _rn FROM ledger_block) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_account AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_account) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_asset AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY index ORDER BY cdc_lsn DESC) AS _rn FROM ledger_asset) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_holding AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY addr, assetid ORDER BY cdc_lsn DESC) AS _rn FROM ledger_holding) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_app AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY index ORDER BY cdc_lsn DESC) AS _rn FROM ledger_app) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_optin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY app, addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_app_optin) WHERE _rn = 1 AND cdc_op <> 'd'),
senders AS (SELECT json_extract_string(CASE WHEN json_valid(txn) THEN txn END, '$.txn.snd') AS addr FROM cur_txn),
blocks AS (SELECT 'block' AS check_name, CAST(round AS VARCHAR) AS key_text, count(*) AS n FROM cur_txn WHERE round NOT IN (SELECT round FROM cur_block) GROUP BY ALL),
accounts AS (
  SELECT 'account', r.addr, count(*) FROM (
    SELECT addr FROM senders UNION ALL SELECT addr FROM cur_holding UNION ALL SELECT addr FROM cur_optin
    UNION ALL SELECT creator_addr FROM cur_asset UNION ALL SELECT creator FROM cur_app) r
  WHERE r.addr IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_account a WHERE a.addr = r.addr) GROUP BY ALL),
assets AS (
  SELECT 'asset', CAST(r.id AS VARCHAR), count(*) FROM (
    SELECT assetid AS id FROM cur_holding UNION ALL SELECT asset FROM cur_txn WHERE typeenum IN (3, 4, 5) AND asset <> 0) r
  WHERE r.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_asset a WHERE a.index = r.id) GROUP BY ALL),
applications AS (
  SELECT 'application', CAST(r.id AS VARCHAR), count(*) FROM (
    SELECT app AS id FROM cur_optin UNION ALL SELECT asset FROM cur_txn WHERE typeenum = 6 AND asset <> 0) r
  WHERE r.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cur_app a WHERE a.index = r.id) GROUP BY ALL),
positions AS (SELECT 'position', CAST(round AS VARCHAR), max(intra) + 1 - count(*) AS n FROM cur_txn GROUP BY round HAVING max(intra) + 1 > count(*))
SELECT * FROM blocks UNION ALL SELECT * FROM accounts UNION ALL SELECT * FROM assets UNION ALL SELECT * FROM applications UNION ALL SELECT * FROM positions
