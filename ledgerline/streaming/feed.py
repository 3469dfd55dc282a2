"""Diagnostics of the landing feed: late days and blocks split across landings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import utc_date


def late_days(feed: DataFrame) -> DataFrame:
    """Block days that received rows landing on a later UTC date than their block."""
    late = feed.where(F.col("block_timestamp").isNotNull()
                      & (F.to_date("landed_at") > utc_date("block_timestamp")))
    return (late.groupBy(utc_date("block_timestamp").alias("block_date"))
            .agg(F.count(F.lit(1)).alias("late_rows"), F.max("landed_at").alias("last_landed_at")))


def split_blocks(feed: DataFrame) -> DataFrame:
    """Block timestamps whose rows arrived in more than one landing.

    Counted in two combinable aggregations (per landing, then per block), so no
    distinct set of landings is ever gathered in one task.
    """
    per_landing = (feed.where(F.col("block_timestamp").isNotNull())
                   .groupBy("block_timestamp", "landed_at").agg(F.count(F.lit(1)).alias("n")))
    return (per_landing.groupBy("block_timestamp")
            .agg(F.count(F.lit(1)).alias("landings"), F.sum("n").cast("bigint").alias("row_count"),
                 F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"))
            .where(F.col("landings") > 1))
