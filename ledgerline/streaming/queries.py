"""Streaming jobs over a folder of source tables.

The folder's transfer_feed table is the landing source of the stream. Landings
that arrive as separate files are processed the same way, one or more files per
micro-batch; the result does not depend on the grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.plans import common
from ledgerline.plans.audit_queries import INVALID_TRANSFERS_QUARANTINE_SQL
from ledgerline.plans.loads import completed, run_full_backfill
from ledgerline.schemas import FEED
from ledgerline.session import configure
from ledgerline.sources.fs import Storage
from ledgerline.sources.target import read_target
from ledgerline.streaming.alerts import read_alerts, run_alerts
from ledgerline.streaming.canonical import read_canonical, run_canonical
from ledgerline.streaming.feed import late_days, split_blocks as _split_blocks
from ledgerline.streaming.quarantine import run_feed_quarantine

FEED_LATE_DAYS_SQL = """
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS block_date, count(*) AS late_rows,
       max(landed_at) AS last_landed_at
FROM transfer_feed
WHERE block_timestamp IS NOT NULL
  AND CAST(timezone('UTC', landed_at) AS DATE) > CAST(timezone('UTC', block_timestamp) AS DATE)
GROUP BY 1
"""
FEED_QUARANTINE_SQL = INVALID_TRANSFERS_QUARANTINE_SQL.replace(
    "FROM token_transfers tt", "FROM transfer_feed tt")
COMPACT_LANDED_FEED_SQL = "SELECT * FROM transfer_feed"
SPLIT_BLOCKS_SQL = """
SELECT block_timestamp, count(DISTINCT landed_at) AS landings, count(*) AS row_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM transfer_feed WHERE block_timestamp IS NOT NULL
GROUP BY block_timestamp HAVING count(DISTINCT landed_at) > 1
"""
CANONICAL_TRANSFERS_SQL = """
WITH landed AS (SELECT * FROM transfer_feed WHERE block_hash IS NOT NULL AND block_number > 0),
hashes AS (SELECT block_number, block_hash, min(landed_at) AS first_at FROM landed GROUP BY ALL),
newest AS (SELECT block_number, block_hash FROM hashes
           QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY first_at DESC, block_hash DESC) = 1)
SELECT min(landed_at) AS landed_at, token_address, from_address, to_address, value, transaction_hash, log_index,
       block_timestamp, block_number, block_hash
FROM landed SEMI JOIN newest USING (block_number, block_hash)
GROUP BY token_address, from_address, to_address, value, transaction_hash, log_index, block_timestamp, block_number, block_hash
"""


FEED_FILE = "transfer_feed.parquet"


def feed_source(spark: SparkSession, sf_dir: str) -> tuple[str, str | None]:
    """The folder that the feed's files lie in, and their name if other tables lie there too.

    A feed may be one file or a folder of part files. A missing feed is an error: a
    stream over it would read nothing and report success.
    """
    folder, storage = sf_dir.rstrip("/"), Storage(spark)
    if not storage.exists(f"{folder}/{FEED_FILE}"):
        raise FileNotFoundError(f"{folder} holds no {FEED_FILE}")
    if storage.is_dir(f"{folder}/{FEED_FILE}"):
        return f"{folder}/{FEED_FILE}", None
    return folder, FEED_FILE


def canonical_transfers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landed transfers without those of blocks that the chain has replaced."""
    config = common.scratch_loader(spark, "canonical-transfers")
    folder, pattern = feed_source(spark, sf_dir)
    run_canonical(spark, folder, f"{config.root}/canonical", f"{config.root}/checkpoints/canonical", file_pattern=pattern)
    return read_canonical(spark, f"{config.root}/canonical")


def large_transfer_alerts(spark: SparkSession, sf_dir: str, percent=1) -> DataFrame:
    """Landed transfers of at least this many hundredths of their token's supply."""
    config = common.scratch_loader(spark, "large-transfers")
    folder, pattern = feed_source(spark, sf_dir)
    run_alerts(spark, folder, common.tokens(spark, sf_dir), f"{config.root}/alerts", f"{config.root}/checkpoints/alerts", percent, file_pattern=pattern)
    return read_alerts(spark, f"{config.root}/alerts")


def feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed rows that cannot reach the target, with reasons, as the stream wrote them."""
    config = common.scratch_loader(spark, "feed-quarantine")
    sink = f"{config.quarantine_path}_feed"
    folder, pattern = feed_source(spark, sf_dir)
    run_feed_quarantine(spark, folder, common.tokens(spark, sf_dir), sink,
                        f"{config.root}/checkpoints/feed-quarantine", file_pattern=pattern)
    schema = T.StructType(FEED.fields + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    return spark.read.schema(schema).parquet(sink)


def feed_late_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block days that received late landings and must be recomputed."""
    configure(spark)
    return late_days(common.feed(spark, sf_dir))


def split_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Blocks whose rows arrived in more than one landing."""
    configure(spark)
    return _split_blocks(common.feed(spark, sf_dir))
