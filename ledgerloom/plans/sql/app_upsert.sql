SELECT index, creator, params, deleted, created_at, closed_at, cdc_lsn FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY index ORDER BY cdc_lsn DESC) AS _rn FROM ledger_app) WHERE _rn = 1 AND cdc_op <> 'd')
