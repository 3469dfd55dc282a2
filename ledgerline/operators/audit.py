"""Audits of the source and target tables: quarantine, dirt, skew and reconciliation.

Every audit is one or two aggregations. Grouping first and joining afterwards
keeps hot keys cheap: a token that carries a tenth of all rows becomes one row
after the map-side partial aggregate, before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.conform import target_columns, violations
from ledgerline.functions.dates import as_date, between_days, utc_date
from ledgerline.functions.validity import is_valid, reasons
from ledgerline.schemas import PARTITION_COLUMN, STAGING_COLUMNS, TARGET_COLUMNS

KNOWN = "__known_token"


def known_addresses(tokens: DataFrame) -> DataFrame:
    """Distinct non-null token addresses, each flagged known (a join side of one row per key)."""
    return (tokens.select(F.col("address").alias("token_address"))
            .where(F.col("token_address").isNotNull()).distinct()
            .withColumn(KNOWN, F.lit(True)))


def with_reasons(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Transfers with the array of every rule they break (empty when none)."""
    flagged = transfers.join(known_addresses(tokens), "token_address", "left")
    return (flagged.withColumn("reasons", reasons(F.col(KNOWN)))
            .select(*transfers.columns, "reasons"))


def quarantined(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Transfer rows that cannot reach the target, one row each, with their reasons."""
    return with_reasons(transfers, tokens).where(F.size("reasons") > 0)


def unknown_tokens(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Addresses that match no token row, their transfer count and a normalised-match hint."""
    def norm(c):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    used = (transfers.where(F.col("token_address").isNotNull())
            .groupBy("token_address").agg(F.count(F.lit(1)).alias("transfers")))
    unknown = used.join(known_addresses(tokens).select("token_address"), "token_address", "left_anti")
    normalised = (tokens.where(F.col("address").isNotNull())
                  .select(norm(F.col("address")).alias("__norm")).distinct()
                  .withColumn("near_match", F.lit(True)))
    return (unknown.withColumn("__norm", norm(F.col("token_address")))
            .join(normalised, "__norm", "left")
            .select("token_address", "transfers",
                    F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match")))


def token_conflicts(tokens: DataFrame) -> DataFrame:
    """Addresses held by more than one token row: copies, and distinct versions (nulls equal)."""
    attrs = ["symbol", "name", "decimals", "total_supply", "block_timestamp",
             "block_number", "block_hash"]
    versions = (tokens.where(F.col("address").isNotNull())
                .groupBy("address", *attrs).agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("address")
            .agg(F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("copies") > 1))


def repeated_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows (all columns equal, nulls equal) that occur more than once, with copies."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def block_hash_conflicts(transfers: DataFrame) -> DataFrame:
    """Block numbers reported with more than one distinct non-null block hash."""
    per_hash = (transfers.where(F.col("block_number").isNotNull())
                .groupBy("block_number", "block_hash").agg(F.count(F.lit(1)).alias("n")))
    return (per_hash.groupBy("block_number")
            .agg(F.count("block_hash").alias("hashes"), F.sum("n").cast("bigint").alias("row_count"))
            .where(F.col("hashes") > 1))


def funnel_by_day(transfers: DataFrame, joined: DataFrame, distinct: DataFrame) -> DataFrame:
    """Per UTC day: raw, joined, valid and distinct row counts.

    ``joined`` is the enriched transfers, ``distinct`` the extract of all days. Each is
    counted by day where it is made, so no task holds whole rows to count them.
    """
    day = utc_date("block_timestamp").alias("block_date")

    def by_day(rows: DataFrame, *counts: Column) -> DataFrame:
        return rows.where(F.col("block_timestamp").isNotNull()).groupBy(day).agg(*counts)

    every = F.count(F.lit(1))
    out = (by_day(transfers, every.alias("raw_rows"))
           .join(by_day(joined, every.alias("joined_rows"), F.count(F.when(is_valid(), 1)).alias("valid_rows")), "block_date", "left")
           .join(by_day(distinct, every.alias("distinct_rows")), "block_date", "left"))
    return out.select("block_date", "raw_rows",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("joined_rows", "valid_rows", "distinct_rows")])


def hot_addresses(transfers: DataFrame, k: int = 10) -> DataFrame:
    """The k token addresses with the most rows, with their share of all rows.

    Counting is a partial aggregate; only the top k rows reach one task.
    """
    counts = transfers.groupBy("token_address").agg(F.count(F.lit(1)).alias("transfers"))
    total = counts.agg(F.sum("transfers").alias("total")).scalar()
    top = (counts.where(F.col("token_address").isNotNull())
           .orderBy(F.col("transfers").desc(), F.col("token_address").asc()).limit(int(k)))
    order = Window.orderBy(F.col("transfers").desc(), F.col("token_address").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "token_address",
                      "transfers", (F.col("transfers") / total).cast("double").alias("share"))


def approx_distinct_by_day(valid_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct (transaction_hash, log_index).

    Sketches merge map-side, so the shuffle carries one sketch per day and task.
    A relative standard deviation of 1% keeps estimates well inside 5%.
    """
    pairs = valid_rows.where(F.col("transaction_hash").isNotNull() & F.col("log_index").isNotNull())
    return (pairs.groupBy(utc_date("block_timestamp").alias("block_date"))
            .agg(F.approx_count_distinct(F.struct("transaction_hash", "log_index"), rsd)
                 .cast("double").alias("approx_transfers")))


def reconcile_by_day(target: DataFrame, expected_staging: DataFrame, start, end) -> DataFrame:
    """Per UTC day of a range: compare target rows with the expected extract.

    Both sides are tagged and grouped by all 13 columns once (nulls equal), so one
    shuffle settles matching, missing and extra rows for every day together.
    """
    day = utc_date("block_timestamp").alias("block_date")
    actual = target.where(between_days("block_timestamp", start, end))
    if PARTITION_COLUMN in target.columns:
        # A stored target also prunes by its partition column; Spark does not
        # derive the partition from the timestamp predicate by itself.
        actual = actual.where(F.col(PARTITION_COLUMN).between(as_date(start), as_date(end)))
    actual = actual.select(*TARGET_COLUMNS)
    expected = expected_staging.select(*target_columns(None))
    tagged = (actual.select(*TARGET_COLUMNS, F.lit(1).alias("a"), F.lit(0).alias("e"))
              .unionByName(expected.select(*TARGET_COLUMNS, F.lit(0).alias("a"), F.lit(1).alias("e"))))
    rows = tagged.groupBy(*TARGET_COLUMNS).agg(F.sum("a").alias("a"), F.max("e").alias("e"))
    per_day = rows.groupBy(day).agg(
        F.sum("a").cast("bigint").alias("target_rows"),
        F.count(F.when(F.col("e") > 0, 1)).alias("expected_rows"),
        F.count(F.when((F.col("e") > 0) & (F.col("a") > 0), 1)).alias("matching_rows"),
        F.count(F.when((F.col("e") > 0) & (F.col("a") == 0), 1)).alias("missing_rows"),
        F.count(F.when((F.col("e") == 0) & (F.col("a") > 0), 1)).alias("extra_rows"))
    return per_day.select("block_date", "target_rows", "expected_rows", "matching_rows",
                          "missing_rows", "extra_rows")


def width_violations(distinct_valid: DataFrame, width: int = 50) -> DataFrame:
    """One row per extract row and column the target would reject."""
    v = distinct_valid.select("token_address", "transaction_hash", "log_index", "block_timestamp",
                              F.explode(violations(width)).alias("v"))
    return v.select("token_address", "transaction_hash", "log_index", "block_timestamp",
                    F.col("v.column_name").alias("column_name"), F.col("v.problem").alias("problem"),
                    F.col("v.length").cast("int").alias("length"))


ZERO_ADDRESS = "0x" + "0" * 40


def daily_activity(distinct_valid: DataFrame) -> DataFrame:
    """Per UTC day and token: transfers, distinct senders and receivers, and mints.

    A transfer is a distinct (transaction_hash, log_index); a mint is one sent
    from the zero address. The distinct counts shuffle on (day, token, value), so
    a token carrying a large share of all rows still spreads over many tasks.
    """
    day = utc_date("block_timestamp").alias("block_date")
    pair = F.struct("transaction_hash", "log_index")
    return (distinct_valid.groupBy(day, "token_address").agg(
        F.countDistinct(pair).alias("transfers"),
        F.countDistinct("from_address").alias("senders"),
        F.countDistinct("to_address").alias("receivers"),
        F.countDistinct(F.when(F.col("from_address") == ZERO_ADDRESS, pair)).alias("mints")))
