"""Steps of the extract: filter transfers, join token metadata, project, deduplicate, cap.

All steps are lazy DataFrame transformations; composed, they form one plan that
Catalyst optimises as a whole. Filters on transfer columns are applied before the
join, so they reach the Parquet scan and shrink the join input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.reuse import per_context
from ledgerline.functions.validity import is_valid
from ledgerline.schemas import STAGING_COLUMNS

# Sort order of a capped extract: time and log position first, then every other
# staging column, so that the order is total over distinct rows.
CAP_ORDER = ["block_timestamp", "log_index"] + [
    c for c in STAGING_COLUMNS if c not in ("block_timestamp", "log_index")]

LITERAL_AMOUNT = "value"


def enrich(transfers: DataFrame, tokens: DataFrame,
           left_key: str = "token_address", right_key: str = "address") -> DataFrame:
    """Inner equi-join of transfers to token rows, projected to the 13 staging columns.

    Keys compare exactly (case and spaces count). Unknown or null addresses drop
    out; an address held by k token rows yields k rows. The join strategy is left
    to the planner: a broadcast hash join while the token side is small, else a
    sort-merge join whose hot keys adaptive execution splits.
    """
    t = transfers.alias("tt")
    k = tokens.alias("t")
    joined = t.join(k, F.col(f"tt.{left_key}") == F.col(f"t.{right_key}"), "inner")
    return joined.select(*_staging_projection())


@per_context
def _staging_projection() -> list[Column]:
    """The 13 staging columns of a transfer (``tt``) joined to a token row (``t``)."""
    return [
        F.col("tt.token_address").alias("token_address"),
        F.col("t.symbol").alias("symbol"),
        F.col("t.name").alias("name"),
        F.col("t.decimals").alias("decimals"),
        F.col("t.total_supply").alias("total_supply"),
        F.col("tt.from_address").alias("from_address"),
        F.col("tt.to_address").alias("to_address"),
        F.col("tt.value").alias("eth_value"),
        F.col("tt.transaction_hash").alias("transaction_hash"),
        F.col("tt.log_index").cast("bigint").alias("log_index"),
        F.col("tt.block_timestamp").alias("block_timestamp"),
        F.col("tt.block_number").cast("bigint").alias("block_number"),
        F.col("tt.block_hash").alias("block_hash"),
    ]


def valid(transfers: DataFrame) -> DataFrame:
    """Transfers that pass the required-column, prefix and positive rules."""
    return transfers.where(is_valid())


def literal_amounts(rows: DataFrame, column: str = "eth_value") -> DataFrame:
    """Parity mode: every amount becomes the literal text 'value', as the source system produced."""
    return rows.withColumn(column, F.lit(LITERAL_AMOUNT))


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, nulls equal.

    A hash aggregate with map-side partial aggregation; distinct rows spread
    evenly over the shuffle, whatever the skew of any single column.
    """
    return df.distinct()


def deduplicate_in_order(transfers: DataFrame) -> DataFrame:
    """:func:`deduplicate`, with rows of the same time side by side.

    Rows of a block repeat its hash and time, so they take far less space together, and a
    task writes few days. All columns are in the order: many rows of one time still spread.
    """
    columns = ["block_timestamp", *[c for c in transfers.columns if c != "block_timestamp"]]
    # Grouping by the columns in this very order needs no second shuffle, as distinct() would.
    rows = transfers.repartitionByRange(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return rows.select(*transfers.columns)


def cap_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in CAP_ORDER]


def cap(df: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` rows in :data:`CAP_ORDER`; ``None`` means no cap.

    A small cap plans as a top-k (each task keeps n rows), a large one as a
    distributed sort; no cap adds no single-partition step at all.
    """
    if n is None:
        return df
    if n < 0:
        raise ValueError("row cap must be non-negative")
    return df.orderBy(*cap_order()).limit(int(n))
