WITH acc AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_account) WHERE _rn = 1 AND cdc_op <> 'd'),
s AS (SELECT * FROM acc WHERE rewards_total > 0)
SELECT addr AS Address, rewards_total * 100.0 / (SELECT sum(rewards_total) FROM s) AS Proportion_in_pc, rewards_total AS Rewards_in_mAlgos, rewards_total / 1000000.0 AS Rewards_in_Algos, (SELECT max(created_at) FROM s) AS CreationRound FROM s ORDER BY rewards_total DESC, addr LIMIT 10
