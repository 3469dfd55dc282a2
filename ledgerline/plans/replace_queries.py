"""Replace semantics over the target table as pure DataFrame jobs.

The batch is the range extract of 2024-04-09 to 2024-04-12 (by default) as
target rows, without width checks; the target is the transfer_history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import replace
from ledgerline.plans import common
from ledgerline.plans.extract import extract_days, extract_range
from ledgerline.plans.extract_queries import UTC_DAY_SQL, VALID_JOINED_SQL
from ledgerline.plans.loads import conform
from ledgerline.session import configure

BATCH_START, BATCH_END = "2024-04-09", "2024-04-12"

TARGET_ROWS_SQL = """token_address, symbol, name, decimals, total_supply, from_address, to_address,
  eth_value AS value, encode(transaction_hash) AS transaction_hash,
  CAST(log_index AS INTEGER) AS log_index, block_timestamp,
  CAST(block_number AS INTEGER) AS block_number, block_hash"""
REPLACE_BATCH_SQL = f"""
SELECT {TARGET_ROWS_SQL} FROM (SELECT DISTINCT * FROM ({VALID_JOINED_SQL}) j
WHERE {UTC_DAY_SQL} BETWEEN DATE '{BATCH_START}' AND DATE '{BATCH_END}') d
"""
SUPERSEDED_ROWS_SQL = f"""
SELECT * FROM transfer_history h
WHERE h.block_timestamp IN (SELECT block_timestamp FROM ({REPLACE_BATCH_SQL}) b)
"""
RETAINED_ROWS_SQL = f"""
SELECT * FROM transfer_history h
WHERE h.block_timestamp IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({REPLACE_BATCH_SQL}) b WHERE b.block_timestamp = h.block_timestamp)
"""
REPLACE_BY_TIMESTAMP_SQL = f"{RETAINED_ROWS_SQL} UNION ALL {REPLACE_BATCH_SQL}"
REPLACE_BY_DATE_SQL = f"""
SELECT * FROM transfer_history h
WHERE h.block_timestamp IS NULL OR NOT EXISTS (
  SELECT 1 FROM ({REPLACE_BATCH_SQL}) b
  WHERE CAST(timezone('UTC', b.block_timestamp) AS DATE) = CAST(timezone('UTC', h.block_timestamp) AS DATE))
UNION ALL {REPLACE_BATCH_SQL}
"""
INSERT_NEW_ONLY_LOAD_SQL = f"""
SELECT * FROM transfer_history
UNION ALL
SELECT * FROM ({REPLACE_BATCH_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM transfer_history h WHERE h.block_timestamp = b.block_timestamp)
"""
_REPAIR_BATCH_SQL = f"""
SELECT {TARGET_ROWS_SQL} FROM (SELECT DISTINCT * FROM ({VALID_JOINED_SQL}) j
WHERE {UTC_DAY_SQL} IN (SELECT CAST(timezone('UTC', block_timestamp) AS DATE) FROM transfer_history
                        WHERE value = 'value' AND block_timestamp IS NOT NULL)) d
"""
REPAIR_LITERAL_VALUE_DAYS_SQL = f"""
SELECT * FROM transfer_history h
WHERE h.block_timestamp IS NULL
   OR NOT EXISTS (SELECT 1 FROM ({_REPAIR_BATCH_SQL}) b WHERE b.block_timestamp = h.block_timestamp)
UNION ALL {_REPAIR_BATCH_SQL}
"""


def replace_batch(spark: SparkSession, sf_dir: str, start_date=BATCH_START,
                  end_date=BATCH_END) -> DataFrame:
    """The range extract as target rows, without width checks."""
    extract = extract_range(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir),
                            start_date, end_date)
    return conform(extract, None)


def superseded_rows(spark: SparkSession, sf_dir: str, start_date=BATCH_START,
                    end_date=BATCH_END) -> DataFrame:
    """Target rows a replace by block timestamp would remove."""
    configure(spark)
    return replace.superseded(common.history(spark, sf_dir),
                              replace_batch(spark, sf_dir, start_date, end_date))


def retained_rows(spark: SparkSession, sf_dir: str, start_date=BATCH_START,
                  end_date=BATCH_END) -> DataFrame:
    """Target rows that survive a replace by block timestamp, null timestamps included."""
    configure(spark)
    return replace.retained(common.history(spark, sf_dir),
                            replace_batch(spark, sf_dir, start_date, end_date))


def replace_by_timestamp(spark: SparkSession, sf_dir: str, start_date=BATCH_START,
                         end_date=BATCH_END) -> DataFrame:
    """Replace target rows sharing an exact block timestamp with the batch, then add it."""
    configure(spark)
    return replace.replace_by_key(common.history(spark, sf_dir),
                                  replace_batch(spark, sf_dir, start_date, end_date))


def replace_by_date(spark: SparkSession, sf_dir: str, start_date=BATCH_START,
                    end_date=BATCH_END) -> DataFrame:
    """Replace whole UTC days of the target that the batch touches."""
    configure(spark)
    return replace.replace_by_date(common.history(spark, sf_dir),
                                   replace_batch(spark, sf_dir, start_date, end_date))


def insert_new_only_load(spark: SparkSession, sf_dir: str, start_date=BATCH_START,
                         end_date=BATCH_END) -> DataFrame:
    """Add only batch rows whose block timestamp the target lacks; never delete."""
    configure(spark)
    return replace.insert_new_only(common.history(spark, sf_dir),
                                   replace_batch(spark, sf_dir, start_date, end_date))


def repair_literal_value_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the days whose target rows hold the literal text 'value' as amount.

    The repair days are a small set of dates (bounded by the calendar); they are
    gathered on the driver and become pushed timestamp ranges of the extract.
    """
    configure(spark)
    target = common.history(spark, sf_dir)
    days = [r[0] for r in (target.where((F.col("value") == "value") & F.col("block_timestamp").isNotNull())
                           .select(F.to_date("block_timestamp")).distinct().collect())]
    batch = conform(extract_days(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir), days),
                    None)
    return replace.replace_by_key(target, batch)
