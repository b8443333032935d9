WITH cur_asset AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY index ORDER BY cdc_lsn DESC) AS _rn FROM ledger_asset) WHERE _rn = 1 AND cdc_op <> 'd'),
fa AS (SELECT index, creator_addr, deleted, created_at, closed_at, TRY_CAST(json_extract_string(j, '$.t') AS DECIMAL(38,0)) AS t, TRY_CAST(json_extract_string(j, '$.dc') AS BIGINT) AS dc, TRY_CAST(json_extract_string(j, '$.df') AS BOOLEAN) AS df, json_extract_string(j, '$.un') AS un, json_extract_string(j, '$.an') AS an, json_extract_string(j, '$.au') AS au, json_extract_string(j, '$.am') AS am, json_extract_string(j, '$.m') AS m, json_extract_string(j, '$.r') AS r, json_extract_string(j, '$.f') AS f, json_extract_string(j, '$.c') AS c FROM (SELECT *, CASE WHEN json_valid(params) THEN params END AS j FROM cur_asset))
SELECT count(*) FILTER (WHERE t = 1) AS AmountOfNFT, count(*) FILTER (WHERE t IS NOT NULL AND t <> 1) AS AmountOfFT, count(*) FILTER (WHERE deleted) AS AmountOfDeletedAssets, max(created_at) AS CreationRound FROM fa
