"""Report plans: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding the ledger change logs as
``<table>.parquet``. Plans read the logs, derive current state and call the
operators; nothing is collected. Writers for the result tables are in
``ledgerloom.plans.reports``.
"""
