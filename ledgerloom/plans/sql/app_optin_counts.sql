WITH o AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY app, addr ORDER BY cdc_lsn DESC) AS _rn FROM ledger_app_optin) WHERE _rn = 1 AND cdc_op <> 'd')
SELECT app, count(*) FILTER (WHERE NOT deleted) AS opted_in, count(*) FILTER (WHERE deleted) AS closed FROM o GROUP BY app
