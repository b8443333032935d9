WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
flat AS (SELECT round, txid, CAST(intra AS BIGINT) AS intra, typeenum, asset, extra, TRY_CAST(json_extract_string(j, '$.rr') AS BIGINT) AS rr, json_extract_string(j, '$.sig') AS sig, TRY_CAST(json_extract_string(j, '$.txn.fee') AS BIGINT) AS txn_fee, TRY_CAST(json_extract_string(j, '$.txn.fv') AS BIGINT) AS txn_fv, json_extract_string(j, '$.txn.gh') AS txn_gh, TRY_CAST(json_extract_string(j, '$.txn.lv') AS BIGINT) AS txn_lv, json_extract_string(j, '$.txn.snd') AS txn_snd, json_extract_string(j, '$.txn.type') AS txn_type, json_extract_string(j, '$.txn.gen') AS txn_gen, json_extract_string(j, '$.txn.grp') AS txn_grp, json_extract_string(j, '$.txn.lx') AS txn_lx, json_extract_string(j, '$.txn.note') AS txn_note, json_extract_string(j, '$.txn.rekey') AS txn_rekey, json_extract_string(j, '$.txn.rcv') AS txn_rcv, TRY_CAST(json_extract_string(j, '$.txn.amt') AS BIGINT) AS txn_amt, json_extract_string(j, '$.txn.close') AS txn_close, json_extract_string(j, '$.txn.votekey') AS txn_votekey, json_extract_string(j, '$.txn.selkey') AS txn_selkey, TRY_CAST(json_extract_string(j, '$.txn.votefst') AS BIGINT) AS txn_votefst, TRY_CAST(json_extract_string(j, '$.txn.votelst') AS BIGINT) AS txn_votelst, TRY_CAST(json_extract_string(j, '$.txn.votekd') AS BIGINT) AS txn_votekd, TRY_CAST(json_extract_string(j, '$.txn.nonpart') AS BOOLEAN) AS txn_nonpart, TRY_CAST(json_extract_string(j, '$.txn.caid') AS BIGINT) AS txn_caid, json_extract_string(j, '$.txn.apar') AS txn_apar, TRY_CAST(json_extract_string(j, '$.txn.xaid') AS BIGINT) AS txn_xaid, TRY_CAST(json_extract_string(j, '$.txn.aamt') AS BIGINT) AS txn_aamt, json_extract_string(j, '$.txn.asnd') AS txn_asnd, json_extract_string(j, '$.txn.arcv') AS txn_arcv, json_extract_string(j, '$.txn.aclose') AS txn_aclose, json_extract_string(j, '$.txn.fadd') AS txn_fadd, TRY_CAST(json_extract_string(j, '$.txn.faid') AS BIGINT) AS txn_faid, TRY_CAST(json_extract_string(j, '$.txn.afrz') AS BOOLEAN) AS txn_afrz, TRY_CAST(json_extract_string(j, '$.txn.apid') AS BIGINT) AS txn_apid, TRY_CAST(json_extract_string(j, '$.txn.apan') AS BIGINT) AS txn_apan, json_extract_string(j, '$.txn.apat') AS txn_apat, json_extract_string(j, '$.txn.apap') AS txn_apap, json_extract_string(j, '$.txn.apaa') AS txn_apaa, json_extract_string(j, '$.txn.apsu') AS txn_apsu, json_extract_string(j, '$.txn.apfa') AS txn_apfa, json_extract_string(j, '$.txn.apas') AS txn_apas, json_extract_string(j, '$.txn.apgs') AS txn_apgs, json_extract_string(j, '$.txn.apls') AS txn_apls, json_extract_string(j, '$.txn.apep') AS txn_apep, json_extract_string(j, '$.txn.sig') AS txn_sig, json_extract_string(j, '$.txn.msig') AS txn_msig, json_extract_string(j, '$.txn.lsig') AS txn_lsig FROM (SELECT *, CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn)),
app AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY index ORDER BY cdc_lsn DESC) AS _rn FROM ledger_app) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT CASE WHEN txn_apan = 1 THEN 'opt_in' WHEN txn_apan = 2 THEN 'close_out' WHEN txn_apan = 3 THEN 'clear_state' WHEN txn_apan = 4 THEN 'updateSC' WHEN txn_apan = 5 THEN 'deleteSC' WHEN txn_apan IS NULL AND txn_apap IS NOT NULL THEN 'createSC' ELSE 'NoOp' END AS usecase, count(*) AS count, (SELECT max(created_at) FROM app) AS CreationRound FROM flat WHERE txn_type = 'appl' GROUP BY 1
