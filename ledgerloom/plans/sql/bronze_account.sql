SELECT * EXCLUDE (kafka_ts, cdc_ts), cdc_ts, kafka_ts AS t_kafka, CAST(round(created_at / 10000.0) AS INTEGER) AS spark_partition FROM ledger_account
