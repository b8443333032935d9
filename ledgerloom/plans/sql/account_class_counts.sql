WITH acc AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_account) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT count(*) FILTER (WHERE rewards_total > 0 AND NOT deleted) AS active_miners, count(*) FILTER (WHERE rewards_total = 0 AND NOT deleted) AS active_users, count(*) FILTER (WHERE deleted) AS deleted_accounts, count(*) FILTER (WHERE rewards_total > 0) AS stakers, count(*) FILTER (WHERE microalgos = 0) AS zero_balance FROM acc
