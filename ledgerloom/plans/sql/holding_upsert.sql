SELECT addr, assetid, amount, frozen, deleted, created_at, closed_at, cdc_lsn FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr, assetid ORDER BY cdc_lsn DESC) AS _rn FROM ledger_holding) WHERE _rn = 1 AND cdc_op <> 'd')
