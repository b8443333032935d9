WITH acc AS (SELECT *, CAST(cdc_ts AS DATE) AS d FROM ledger_account),
ast AS (SELECT *, CAST(cdc_ts AS DATE) AS d, TRY_CAST(json_extract_string(CASE WHEN json_valid(params) THEN params END, '$.t') AS DECIMAL(38,0)) AS t FROM ledger_asset),
app AS (SELECT *, CAST(cdc_ts AS DATE) AS d FROM ledger_app),
days AS (SELECT d AS day FROM acc UNION SELECT d FROM ast UNION SELECT d FROM app),
acc_state AS (SELECT day, addr, arg_max(cdc_op, cdc_lsn) AS op, arg_max(microalgos, cdc_lsn) AS bal, arg_max(rewards_total, cdc_lsn) AS rew FROM days JOIN acc ON d <= day GROUP BY ALL),
ast_state AS (SELECT day, index, arg_max(cdc_op, cdc_lsn) AS op, arg_max(struct_pack(t := t, del := deleted), cdc_lsn) AS v FROM days JOIN ast ON d <= day GROUP BY ALL),
app_state AS (SELECT day, index, arg_max(cdc_op, cdc_lsn) AS op FROM days JOIN app ON d <= day GROUP BY ALL),
a AS (SELECT day, count(*) AS accounts, count(*) FILTER (WHERE rew > 0) AS stakers, sum(bal) AS balance, sum(rew) AS rewards FROM acc_state WHERE op <> 'd' GROUP BY day),
s AS (SELECT day, count(*) FILTER (WHERE v.t = 1) AS nft, count(*) FILTER (WHERE v.t <> 1) AS ft, count(*) FILTER (WHERE v.del) AS deleted_assets FROM ast_state WHERE op <> 'd' GROUP BY day),
p AS (SELECT day, count(*) AS applications FROM app_state WHERE op <> 'd' GROUP BY day)
SELECT day, coalesce(accounts, 0) AS accounts, coalesce(stakers, 0) AS stakers, balance, rewards, coalesce(nft, 0) AS nft,
       coalesce(ft, 0) AS ft, coalesce(deleted_assets, 0) AS deleted_assets, coalesce(applications, 0) AS applications
FROM days LEFT JOIN a USING (day) LEFT JOIN s USING (day) LEFT JOIN p USING (day)
