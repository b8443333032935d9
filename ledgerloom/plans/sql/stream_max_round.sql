SELECT max(round) AS max_round FROM ledger_block
