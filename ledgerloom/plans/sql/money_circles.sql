WITH cur_txn AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY round, intra ORDER BY cdc_lsn DESC) AS _rn FROM ledger_txn) WHERE _rn = 1 AND cdc_op <> 'd'),
payload AS (SELECT round, intra, CASE WHEN json_valid(txn) THEN txn END AS j FROM cur_txn WHERE typeenum = 1),
pay AS (SELECT round, intra, json_extract_string(j, '$.txn.snd') AS src, json_extract_string(j, '$.txn.rcv') AS dst,
               TRY_CAST(json_extract_string(j, '$.txn.amt') AS BIGINT) AS amount
        FROM payload WHERE src IS NOT NULL AND dst IS NOT NULL),
paid AS (SELECT src, dst, sum(CAST(amount AS DECIMAL(38, 0))) AS amount FROM pay WHERE amount > 0 AND src <> dst GROUP BY src, dst)
SELECT x.src AS account1, y.src AS account2, z.src AS account3, least(x.amount, y.amount, z.amount) AS amount
FROM paid x JOIN paid y ON y.src = x.dst JOIN paid z ON z.src = y.dst AND z.dst = x.src
WHERE x.src < y.src AND x.src < z.src
