WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
flat AS (SELECT round, txid, CAST(intra AS BIGINT) AS intra, typeenum, asset, extra, TRY_CAST(json_extract_string(j, '$.rr') AS BIGINT) AS rr, json_extract_string(j, '$.sig') AS sig, TRY_CAST(json_extract_string(j, '$.txn.fee') AS BIGINT) AS txn_fee, TRY_CAST(json_extract_string(j, '$.txn.fv') AS BIGINT) AS txn_fv, json_extract_string(j, '$.txn.gh') AS txn_gh, TRY_CAST(json_extract_string(j, '$.txn.lv') AS BIGINT) AS txn_lv, json_extract_string(j, '$.txn.snd') AS txn_snd, json_extract_string(j, '$.txn.type') AS txn_type, json_extract_string(j, '$.txn.gen') AS txn_gen, json_extract_string(j, '$.txn.grp') AS txn_grp, json_extract_string(j, '$.txn.lx') AS txn_lx, json_extract_string(j, '$.txn.note') AS txn_note, json_extract_string(j, '$.txn.rekey') AS txn_rekey, json_extract_string(j, '$.txn.rcv') AS txn_rcv, TRY_CAST(json_extract_string(j, '$.txn.amt') AS BIGINT) AS txn_amt, json_extract_string(j, '$.txn.close') AS txn_close, json_extract_string(j, '$.txn.votekey') AS txn_votekey, json_extract_string(j, '$.txn.selkey') AS txn_selkey, TRY_CAST(json_extract_string(j, '$.txn.votefst') AS BIGINT) AS txn_votefst, TRY_CAST(json_extract_string(j, '$.txn.votelst') AS BIGINT) AS txn_votelst, TRY_CAST(json_extract_string(j, '$.txn.votekd') AS BIGINT) AS txn_votekd, TRY_CAST(json_extract_string(j, '$.txn.nonpart') AS BOOLEAN) AS txn_nonpart, TRY_CAST(json_extract_string(j, '$.txn.caid') AS BIGINT) AS txn_caid, json_extract_string(j, '$.txn.apar') AS txn_apar, TRY_CAST(json_extract_string(j, '$.txn.xaid') AS BIGINT) AS txn_xaid, TRY_CAST(json_extract_string(j, '$.txn.aamt') AS BIGINT) AS txn_aamt, json_extract_string(j, '$.txn.asnd') AS txn_asnd, json_extract_string(j, '$.txn.arcv') AS txn_arcv, json_extract_string(j, '$.txn.aclose') AS txn_aclose, json_extract_string(j, '$.txn.fadd') AS txn_fadd, TRY_CAST(json_extract_string(j, '$.txn.faid') AS BIGINT) AS txn_faid, TRY_CAST(json_extract_string(j, '$.txn.afrz') AS BOOLEAN) AS txn_afrz, TRY_CAST(json_extract_string(j, '$.txn.apid') AS BIGINT) AS txn_apid, TRY_CAST(json_extract_string(j, '$.txn.apan') AS BIGINT) AS txn_apan, json_extract_string(j, '$.txn.apat') AS txn_apat, json_extract_string(j, '$.txn.apap') AS txn_apap, json_extract_string(j, '$.txn.apaa') AS txn_apaa, json_extract_string(j, '$.txn.apsu') AS txn_apsu, json_extract_string(j, '$.txn.apfa') AS txn_apfa, json_extract_string(j, '$.txn.apas') AS txn_apas, json_extract_string(j, '$.txn.apgs') AS txn_apgs, json_extract_string(j, '$.txn.apls') AS txn_apls, json_extract_string(j, '$.txn.apep') AS txn_apep, json_extract_string(j, '$.txn.sig') AS txn_sig, json_extract_string(j, '$.txn.msig') AS txn_msig, json_extract_string(j, '$.txn.lsig') AS txn_lsig FROM (SELECT *, CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn)),
pay AS (SELECT txn_snd AS src, txn_rcv AS dst, txn_amt AS amount, txn_fee AS fee, round AS blockNumber, intra AS intraBlockTxNumber, txid AS txId, txn_close AS closedSndAccountTx FROM flat WHERE typeenum = 1 AND txn_snd IS NOT NULL AND txn_rcv IS NOT NULL),
kr AS (SELECT txn_snd AS src, CAST(0 AS BIGINT) AS dst, txn_fee AS fee, round AS blockNumber, intra AS intraBlockTxNumber, txid AS txId, CASE WHEN coalesce(txn_selkey, CAST(txn_votefst AS VARCHAR), CAST(txn_votekd AS VARCHAR), txn_votekey, CAST(txn_votelst AS VARCHAR)) IS NOT NULL THEN 'online' ELSE 'offline' END AS keyRegistrationType FROM flat WHERE typeenum = 2 AND txn_snd IS NOT NULL),
ac AS (SELECT txn_snd AS src, asset AS dst, txn_fee AS fee, round AS blockNumber, intra AS intraBlockTxNumber, txid AS txId, txn_caid AS assetId, txn_apar AS configurationParameters, CASE WHEN txn_caid IS NULL THEN 'creation' WHEN txn_apar IS NOT NULL THEN 'configuration' ELSE 'destruction' END AS configurationType FROM flat WHERE typeenum = 3 AND txn_snd IS NOT NULL),
axf AS (SELECT txn_snd AS src, txn_arcv AS dst, txn_aamt AS amount, txn_fee AS fee, round AS blockNumber, intra AS intraBlockTxNumber, txid AS txId, txn_xaid AS assetId, txn_asnd AS assetSenderInRevokingTx, CASE WHEN txn_asnd IS NOT NULL THEN 'revoke' WHEN txn_snd = txn_arcv THEN 'opt-in' ELSE 'transfer' END AS transferType FROM flat WHERE typeenum = 4 AND txn_snd IS NOT NULL AND txn_arcv IS NOT NULL),
af AS (SELECT txn_snd AS src, asset AS dst, txn_fee AS fee, round AS blockNumber, intra AS intraBlockTxNumber, txid AS txId, txn_fadd AS frozenAssetAccountHolder, txn_faid AS assetIdBeingFrozen, CASE WHEN txn_afrz THEN 'freeze' WHEN NOT txn_afrz THEN 'unfreeze' END AS freezeType FROM flat WHERE typeenum = 5 AND txn_snd IS NOT NULL),
apc AS (SELECT txn_snd AS src, asset AS dst, txn_fee AS fee, round AS blockNumber, intra AS intraBlockTxNumber, txid AS txId, CASE WHEN txn_apan IS NULL AND txn_apid IS NULL AND txn_apap IS NOT NULL AND txn_apsu IS NOT NULL THEN 'create' WHEN txn_apan = 4 THEN 'update' WHEN txn_apan = 5 THEN 'delete' WHEN txn_apan = 1 THEN 'opt-in' WHEN txn_apan = 2 THEN 'close-out' WHEN txn_apan = 3 THEN 'clear-state' ELSE 'noOp' END AS applicationCallType, txn_apan AS applicationCallTypeEnum, txn_apid AS applicationId, txn_apap AS approvalProgram, txn_apsu AS clearProgram, txn_apaa AS applicationCallArguments, txn_apat AS accountsList, txn_apfa AS applicationsList, txn_apas AS assetsList FROM flat WHERE typeenum = 6 AND txn_snd IS NOT NULL),
alle AS (SELECT 'PAYMENT' AS edge_type, src, dst, blockNumber, intraBlockTxNumber, fee FROM pay UNION ALL SELECT 'KEY_REGISTRATION', src, CAST(dst AS VARCHAR), blockNumber, intraBlockTxNumber, fee FROM kr UNION ALL SELECT 'ASSET_CONFIGURATION', src, CAST(dst AS VARCHAR), blockNumber, intraBlockTxNumber, fee FROM ac UNION ALL SELECT 'ASSET_TRANSFER', src, dst, blockNumber, intraBlockTxNumber, fee FROM axf UNION ALL SELECT 'ASSET_FREEZE', src, CAST(dst AS VARCHAR), blockNumber, intraBlockTxNumber, fee FROM af UNION ALL SELECT 'APPLICATION_CALL', src, CAST(dst AS VARCHAR), blockNumber, intraBlockTxNumber, fee FROM apc),
nodes AS (SELECT DISTINCT label, id FROM (SELECT 'Account' AS label, src AS id FROM alle UNION ALL SELECT 'Account', dst FROM pay UNION ALL SELECT 'Account', dst FROM axf UNION ALL SELECT 'Asset', CAST(dst AS VARCHAR) FROM ac UNION ALL SELECT 'Asset', CAST(dst AS VARCHAR) FROM af UNION ALL SELECT 'Asset', CAST(assetId AS VARCHAR) FROM axf UNION ALL SELECT 'Application', CAST(dst AS VARCHAR) FROM apc UNION ALL SELECT 'ParticipationNode', '0' FROM kr) WHERE id IS NOT NULL)
SELECT n.id AS account, CAST(count(p.src) AS DOUBLE) AS degree FROM nodes n LEFT JOIN pay p ON p.src = n.id WHERE n.label = 'Account' GROUP BY n.id ORDER BY degree DESC, account LIMIT 50
