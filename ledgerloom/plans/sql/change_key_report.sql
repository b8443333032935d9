SELECT 'ledger_txn' AS table_name, CAST(round AS VARCHAR) || '|' || CAST(intra AS VARCHAR) AS key_text, count(DISTINCT cdc_lsn) AS n_changes, count(DISTINCT cdc_lsn) FILTER (WHERE cdc_op = 'd') AS n_deletes FROM ledger_txn GROUP BY ALL HAVING count(DISTINCT cdc_lsn) > 1
UNION ALL
SELECT 'ledger_block' AS table_name, CAST(round AS VARCHAR) AS key_text, count(DISTINCT cdc_lsn) AS n_changes, count(DISTINCT cdc_lsn) FILTER (WHERE cdc_op = 'd') AS n_deletes FROM ledger_block GROUP BY ALL HAVING count(DISTINCT cdc_lsn) > 1
UNION ALL
SELECT 'ledger_account' AS table_name, CAST(addr AS VARCHAR) AS key_text, count(DISTINCT cdc_lsn) AS n_changes, count(DISTINCT cdc_lsn) FILTER (WHERE cdc_op = 'd') AS n_deletes FROM ledger_account GROUP BY ALL HAVING count(DISTINCT cdc_lsn) > 1
UNION ALL
SELECT 'ledger_asset' AS table_name, CAST(index AS VARCHAR) AS key_text, count(DISTINCT cdc_lsn) AS n_changes, count(DISTINCT cdc_lsn) FILTER (WHERE cdc_op = 'd') AS n_deletes FROM ledger_asset GROUP BY ALL HAVING count(DISTINCT cdc_lsn) > 1
UNION ALL
SELECT 'ledger_holding' AS table_name, CAST(addr AS VARCHAR) || '|' || CAST(assetid AS VARCHAR) AS key_text, count(DISTINCT cdc_lsn) AS n_changes, count(DISTINCT cdc_lsn) FILTER (WHERE cdc_op = 'd') AS n_deletes FROM ledger_holding GROUP BY ALL HAVING count(DISTINCT cdc_lsn) > 1
UNION ALL
SELECT 'ledger_app' AS table_name, CAST(index AS VARCHAR) AS key_text, count(DISTINCT cdc_lsn) AS n_changes, count(DISTINCT cdc_lsn) FILTER (WHERE cdc_op = 'd') AS n_deletes FROM ledger_app GROUP BY ALL HAVING count(DISTINCT cdc_lsn) > 1
UNION ALL
SELECT 'ledger_app_optin' AS table_name, CAST(app AS VARCHAR) || '|' || CAST(addr AS VARCHAR) AS key_text, count(DISTINCT cdc_lsn) AS n_changes, count(DISTINCT cdc_lsn) FILTER (WHERE cdc_op = 'd') AS n_deletes FROM ledger_app_optin GROUP BY ALL HAVING count(DISTINCT cdc_lsn) > 1
