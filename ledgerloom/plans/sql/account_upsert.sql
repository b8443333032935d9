SELECT addr, microalgos, rewardsbase, rewards_total, deleted, created_at, closed_at, keytype, account_data, cdc_lsn FROM (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_account) WHERE _rn = 1 AND cdc_op <> 'd')
