WITH acc AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_account) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT avg(rewards_total) AS avg_reward, count(*) AS n FROM acc WHERE rewards_total > 0 AND NOT deleted
