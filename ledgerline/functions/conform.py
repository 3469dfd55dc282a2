"""Expressions that turn staging rows into target rows.

The target bounds eight text columns to a width (50 by default) and holds two
32-bit integers. A value that does not fit fails the job through ``raise_error``
inside the same projection, so the check costs no extra pass and runs before
anything is written. Trailing spaces beyond the width are cut, not rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.reuse import per_context
from ledgerline.schemas import BOUNDED_TEXT, INT32_COLUMNS

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1
DEFAULT_WIDTH = 50

# Staging name of each target column.
STAGING_NAME = {"value": "eth_value"}


def overflows_width(c: Column, width: int) -> Column:
    """True when a character other than a space lies beyond ``width`` code points."""
    return F.length(F.rtrim(c)) > width


def fit_width(c: Column, column: str, width: int) -> Column:
    return (F.when(overflows_width(c, width),
                   F.raise_error(F.lit(f"value too long for column {column}: "
                                       f"more than {width} characters")))
            .when(F.length(c) > width, F.substring(c, 1, width))
            .otherwise(c))


def out_of_int32(c: Column) -> Column:
    return (c < INT32_MIN) | (c > INT32_MAX)


def fit_int32(c: Column, column: str) -> Column:
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(~out_of_int32(c), c.cast("int"))
            .otherwise(F.raise_error(F.lit(f"value out of 32-bit range for column {column}")))
            .cast("int"))


def hash_bytes(c: Column) -> Column:
    """The UTF-8 bytes of the hash text: a 66-character ``0x`` hash gives 66 bytes."""
    return F.encode(c, "UTF-8")


@per_context
def target_columns(width: int | None = DEFAULT_WIDTH) -> list[Column]:
    """Projection from staging columns to the 13 target columns.

    ``width=None`` renames and retypes without any width or range check (for
    comparisons and dry runs); integers then still raise on overflow (ANSI cast).
    """
    out = []
    for name in ["token_address", "symbol", "name", "decimals", "total_supply",
                 "from_address", "to_address", "value"]:
        src = F.col(STAGING_NAME.get(name, name))
        out.append((src if width is None else fit_width(src, name, width)).alias(name))
    out.append(hash_bytes(F.col("transaction_hash")).alias("transaction_hash"))
    for name in ["log_index", "block_timestamp", "block_number"]:
        if name in INT32_COLUMNS:
            src = F.col(name)
            out.append((src.cast("int") if width is None else fit_int32(src, name)).alias(name))
        else:
            out.append(F.col(name).alias(name))
    out.append(F.col("block_hash").alias("block_hash"))
    return out


@per_context
def violations(width: int = DEFAULT_WIDTH) -> Column:
    """Array of (column_name, problem, length) for every value the target rejects."""
    items = []
    for name in BOUNDED_TEXT:
        src = STAGING_NAME.get(name, name)
        c = F.col(src)
        items.append(F.when(overflows_width(c, width), F.struct(
            F.lit(src).alias("column_name"), F.lit("too_long").alias("problem"),
            F.length(c).alias("length"))))
    for name in INT32_COLUMNS:
        c = F.col(name)
        items.append(F.when(out_of_int32(c), F.struct(
            F.lit(name).alias("column_name"), F.lit("out_of_range").alias("problem"),
            F.lit(None).cast("int").alias("length"))))
    return F.array_compact(F.array(*items))


def misfit(width: int = DEFAULT_WIDTH) -> Column:
    """Why the target would reject a staging row (its first such value), or null."""
    first = F.get(violations(width), F.lit(0))
    return (F.when(first["problem"] == "too_long", F.concat(F.lit("value too long for column "), first["column_name"]))
            .when(first["problem"] == "out_of_range", F.concat(F.lit("value out of 32-bit range for column "), first["column_name"])))
