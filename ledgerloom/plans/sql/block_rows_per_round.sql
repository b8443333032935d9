SELECT round, count(*) AS n FROM ledger_block GROUP BY round HAVING count(*) >= 1
