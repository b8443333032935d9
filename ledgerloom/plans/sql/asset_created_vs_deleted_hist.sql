WITH cur_asset AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY index ORDER BY cdc_lsn DESC) AS _rn FROM ledger_asset) WHERE _rn = 1 AND cdc_op <> 'd'),
fa AS (SELECT index, creator_addr, deleted, created_at, closed_at, TRY_CAST(json_extract_string(j, '$.t') AS DECIMAL(38,0)) AS t, TRY_CAST(json_extract_string(j, '$.dc') AS BIGINT) AS dc, TRY_CAST(json_extract_string(j, '$.df') AS BOOLEAN) AS df, json_extract_string(j, '$.un') AS un, json_extract_string(j, '$.an') AS an, json_extract_string(j, '$.au') AS au, json_extract_string(j, '$.am') AS am, json_extract_string(j, '$.m') AS m, json_extract_string(j, '$.r') AS r, json_extract_string(j, '$.f') AS f, json_extract_string(j, '$.c') AS c FROM (SELECT *, CASE WHEN json_valid(params) THEN params END AS j FROM cur_asset)),
vals AS (SELECT 'created' AS series, created_at::DOUBLE AS x FROM fa WHERE t IS NOT NULL UNION ALL SELECT 'deleted', closed_at::DOUBLE FROM fa WHERE deleted AND closed_at IS NOT NULL),
st AS (SELECT series, min(x)::DOUBLE AS mn, max(x)::DOUBLE AS mx FROM vals GROUP BY series),
rg AS (SELECT series, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM st),
edges AS (SELECT series, b, lo + (b::DOUBLE * (hi - lo)) / 50 AS e0, lo + ((b + 1)::DOUBLE * (hi - lo)) / 50 AS e1 FROM rg, range(0, 50) r(b))
SELECT edges.series, CAST(b AS INTEGER) AS bin, e0 AS lo_edge, e1 AS hi_edge,
 (SELECT count(*) FROM vals v WHERE v.series = edges.series AND v.x >= e0 AND (v.x < e1 OR (b = 49 AND v.x <= e1)))::BIGINT AS count
FROM edges
