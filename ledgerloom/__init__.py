"""Ledger analytics on Spark.

Change logs of a public ledger's indexer database (transactions, blocks,
accounts, assets, holdings, applications and application opt-ins) are turned
into current-state tables, a typed transaction graph and dashboard reports.
Every operator takes and returns DataFrames; streaming jobs wrap the same
operators around Structured Streaming sources and sinks.
"""

__version__ = "0.1.0"
