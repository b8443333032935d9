SELECT * FROM ledger_txn
