SELECT round, intra, txid, typeenum, asset, txn, extra, cdc_lsn FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd')
