SELECT round, realtime, rewardslevel, header, cdc_lsn FROM ledger_block WHERE round > 6000000
