"""Bring the token columns of stored transfers up to date.

Each load freezes a token's symbol, name, decimals and supply as they were that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.conform import fit_width
from ledgerline.schemas import PARTITION_COLUMN, TARGET_COLUMNS, TOKEN_ATTRIBUTES
from ledgerline.sources.target import LoaderConfig, finish_pending, new_run_id, read_days, read_target, rewrite_days, with_partition


def sole_versions(tokens: DataFrame) -> DataFrame:
    """token_address and ``fresh``, the details of every token that has one version only."""
    versions = tokens.select(F.col("address").alias("token_address"), F.struct(*TOKEN_ATTRIBUTES).alias("fresh")).distinct()
    counted = versions.groupBy("token_address").agg(F.count(F.lit(1)).alias("versions"), F.max("fresh").alias("fresh"))
    return counted.where("versions = 1").select("token_address", "fresh")


def _refreshed(name: str, width: int) -> Column:
    """A row's new value. It is checked only where it differs, so stored values never fail."""
    fresh, stored = F.col("fresh")[name], F.col(name)
    return F.when(F.col("fresh").isNull() | fresh.eqNullSafe(stored), stored).otherwise(fit_width(fresh, name, width))


def refresh_tokens(spark: SparkSession, config: LoaderConfig, tokens: DataFrame) -> list:
    """Write each token's present details into the target's rows; returns the days rewritten.

    A token with no row or several versions keeps its stored details. Only days with a
    changed row are written (None stands for the rows without a timestamp); no row is
    added, removed or merged. A value that does not fit fails the run before the
    target changes. A second run changes nothing.
    """
    finish_pending(spark, config)
    fresh = sole_versions(tokens)
    new = {name: _refreshed(name, config.width) for name in TOKEN_ATTRIBUTES}
    differs = F.lit(False)
    for name in TOKEN_ATTRIBUTES:
        differs |= ~new[name].eqNullSafe(F.col(name))
    changed = with_partition(read_target(spark, config)).join(fresh, "token_address").where(differs)
    days = [r[0] for r in changed.select(PARTITION_COLUMN).distinct().collect()]  # as many as the calendar has
    if days:
        rows = read_days(spark, config, days).join(fresh, "token_address", "left")
        rows = rows.select(*[new.get(c, F.col(c)).alias(c) for c in TARGET_COLUMNS], PARTITION_COLUMN)
        rewrite_days(spark, config, rows, new_run_id("refresh"))
    return days
