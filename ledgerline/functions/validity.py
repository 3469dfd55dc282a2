"""Validity rules a transfer must pass to reach the target, and their reason names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.reuse import per_context

# Columns that must be present; the other seven staging columns may be null.
REQUIRED = ("token_address", "transaction_hash", "log_index", "block_timestamp",
            "block_number", "block_hash")
ADDRESS_PREFIX = "0x"
POSITIVE = ("block_number", "log_index")


def all_present(cols=REQUIRED) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def has_prefix(col: str = "token_address", prefix: str = ADDRESS_PREFIX) -> Column:
    """Case-sensitive prefix test, as SQL ``LIKE '0x%'``; no length or hex check."""
    return F.col(col).startswith(prefix)


def all_positive(cols=POSITIVE) -> Column:
    """Strictly above zero. A log index of 0 is dropped by this rule too."""
    return reduce(lambda a, b: a & b, [F.col(c) > 0 for c in cols])


@per_context
def is_valid() -> Column:
    return all_present() & has_prefix() & all_positive()


# Reason names in their fixed report order.
REASON_NAMES = [
    "null_token_address", "null_transaction_hash", "null_log_index",
    "null_block_timestamp", "null_block_number", "null_block_hash",
    "bad_prefix", "block_number_not_positive", "log_index_not_positive", "unknown_token",
]


def reasons(known_token: Column) -> Column:
    """Array of every rule a transfer row breaks, in :data:`REASON_NAMES` order.

    ``known_token`` is true when the row's token_address matches a token row.
    """
    addr = F.col("token_address")
    checks = [F.col(c).isNull() for c in REQUIRED] + [
        addr.isNotNull() & ~addr.startswith(ADDRESS_PREFIX),
        F.col("block_number").isNotNull() & (F.col("block_number") <= 0),
        F.col("log_index").isNotNull() & (F.col("log_index") <= 0),
        addr.isNotNull() & ~F.coalesce(known_token, F.lit(False)),
    ]
    return F.array_compact(F.array(*[F.when(check, F.lit(name))
                                     for name, check in zip(REASON_NAMES, checks)]))
