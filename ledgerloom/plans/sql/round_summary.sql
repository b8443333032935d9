WITH blk AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round ORDER BY cdc_lsn DESC) AS _rn FROM ledger_block) WHERE _rn = 1 AND cdc_op <> 'd'),
cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT (SELECT count(*) FROM blk) AS n_rounds, (SELECT max(round) FROM blk) AS max_round, (SELECT sum(CAST(round AS DECIMAL(38,0))) FROM cur_txn) AS sum_round
