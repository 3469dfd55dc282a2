"""Fixed schemas of the source tables, the staging table and the target table.

Schemas are never inferred: every reader passes one of these, so a changed source
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS, B, D = (T.StringType(), T.LongType(), T.IntegerType(),
                     T.TimestampType(), T.BinaryType(), T.DateType())


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSFER_FIELDS = [
    ("token_address", S), ("from_address", S), ("to_address", S), ("value", S),
    ("transaction_hash", S), ("log_index", L), ("block_timestamp", TS),
    ("block_number", L), ("block_hash", S),
]
TRANSFERS = _struct(TRANSFER_FIELDS)
TRANSFER_COLUMNS = [name for name, _ in TRANSFER_FIELDS]

TOKENS = _struct([
    ("address", S), ("symbol", S), ("name", S), ("decimals", S), ("total_supply", S),
    ("block_timestamp", TS), ("block_number", L), ("block_hash", S),
])
# The token attributes the extract carries; the token's own block columns are not used.
TOKEN_ATTRIBUTES = ["symbol", "name", "decimals", "total_supply"]

STAGING_FIELDS = [
    ("token_address", S), ("symbol", S), ("name", S), ("decimals", S), ("total_supply", S),
    ("from_address", S), ("to_address", S), ("eth_value", S), ("transaction_hash", S),
    ("log_index", L), ("block_timestamp", TS), ("block_number", L), ("block_hash", S),
]
STAGING = _struct(STAGING_FIELDS)
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]
# All staging columns as text: the shape of one CSV record before typing.
STAGING_TEXT = _struct([(name, S) for name in STAGING_COLUMNS])

TARGET_FIELDS = [
    ("token_address", S), ("symbol", S), ("name", S), ("decimals", S), ("total_supply", S),
    ("from_address", S), ("to_address", S), ("value", S), ("transaction_hash", B),
    ("log_index", I), ("block_timestamp", TS), ("block_number", I), ("block_hash", S),
]
TARGET = _struct(TARGET_FIELDS)
TARGET_COLUMNS = [name for name, _ in TARGET_FIELDS]
# Text columns the target bounds to a fixed width (block_hash is unbounded).
BOUNDED_TEXT = ["token_address", "symbol", "name", "decimals", "total_supply",
                "from_address", "to_address", "value"]
INT32_COLUMNS = ["log_index", "block_number"]

# The stored target carries a derived partition column.
PARTITION_COLUMN = "block_date"
STORED_TARGET = _struct(TARGET_FIELDS + [(PARTITION_COLUMN, D)])

FEED = _struct([("landed_at", TS)] + TRANSFER_FIELDS)

LAKE_FILES = _struct([("file_id", L), ("file_name", S), ("written_at", TS), ("body", S)])

LOAD_RUNS = _struct([
    ("run_id", L), ("run_kind", S), ("ds", D), ("start_date", D), ("query_limit", L),
    ("attempt", I), ("requested_at", TS),
])

RUN_LOG = _struct([
    ("run_id", S), ("request_id", L), ("run_kind", S), ("label", S), ("ds", D), ("start_date", D),
    ("query_limit", L), ("status", S), ("error", S), ("batch_rows", L),
    ("started_at", TS), ("finished_at", TS),
])
