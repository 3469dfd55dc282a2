"""ledgerline: incremental ETL of ERC-20 style token transfers on Apache Spark.

The library joins transfer logs to token metadata, selects a day or a date range,
validates and deduplicates the rows, exports them to a CSV lake and loads them
idempotently into a date-partitioned Parquet table (or a JDBC table), as a bulk
backfill, a daily batch or a Structured Streaming job.
"""

__version__ = "0.1.0"
