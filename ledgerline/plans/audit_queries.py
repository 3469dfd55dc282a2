"""Audit jobs over the source and target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audit
from ledgerline.operators.extract import enrich, valid
from ledgerline.plans import common
from ledgerline.plans.extract import extract_all, extract_range
from ledgerline.plans.extract_queries import UTC_DAY_SQL, VALID_JOINED_SQL
from ledgerline.plans.replace_queries import TARGET_ROWS_SQL
from ledgerline.schemas import TARGET_COLUMNS, TRANSFER_COLUMNS
from ledgerline.session import configure

RECONCILE_START, RECONCILE_END = "2024-03-01", "2024-04-10"

INVALID_TRANSFERS_QUARANTINE_SQL = """
WITH k AS (SELECT DISTINCT address FROM tokens WHERE address IS NOT NULL),
r AS (
  SELECT tt.*, list_filter([
    CASE WHEN tt.token_address IS NULL THEN 'null_token_address' END,
    CASE WHEN tt.transaction_hash IS NULL THEN 'null_transaction_hash' END,
    CASE WHEN tt.log_index IS NULL THEN 'null_log_index' END,
    CASE WHEN tt.block_timestamp IS NULL THEN 'null_block_timestamp' END,
    CASE WHEN tt.block_number IS NULL THEN 'null_block_number' END,
    CASE WHEN tt.block_hash IS NULL THEN 'null_block_hash' END,
    CASE WHEN tt.token_address IS NOT NULL AND NOT starts_with(tt.token_address, '0x') THEN 'bad_prefix' END,
    CASE WHEN tt.block_number <= 0 THEN 'block_number_not_positive' END,
    CASE WHEN tt.log_index <= 0 THEN 'log_index_not_positive' END,
    CASE WHEN tt.token_address IS NOT NULL AND k.address IS NULL THEN 'unknown_token' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM token_transfers tt LEFT JOIN k ON tt.token_address = k.address)
SELECT * FROM r WHERE len(reasons) > 0
"""
UNKNOWN_TOKEN_ADDRESSES_SQL = """
WITH u AS (SELECT token_address, count(*) AS transfers FROM token_transfers
           WHERE token_address IS NOT NULL GROUP BY token_address)
SELECT u.token_address, u.transfers,
       EXISTS (SELECT 1 FROM tokens t WHERE t.address IS NOT NULL AND
               lower(regexp_replace(t.address, '^\\s+|\\s+$', '', 'g')) =
               lower(regexp_replace(u.token_address, '^\\s+|\\s+$', '', 'g'))) AS near_match
FROM u WHERE NOT EXISTS (SELECT 1 FROM tokens t WHERE t.address = u.token_address)
"""
TOKEN_CONFLICTS_SQL = """
WITH v AS (SELECT address, symbol, name, decimals, total_supply, block_timestamp, block_number,
                  block_hash, count(*) AS n
           FROM tokens WHERE address IS NOT NULL GROUP BY ALL)
SELECT address, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM v
GROUP BY address HAVING sum(n) > 1
"""
DUPLICATE_TRANSFER_ROWS_SQL = """
SELECT token_address, from_address, to_address, value, transaction_hash, log_index,
       block_timestamp, block_number, block_hash, count(*) AS copies
FROM token_transfers GROUP BY ALL HAVING count(*) > 1
"""
BLOCK_HASH_CONFLICTS_SQL = """
SELECT block_number, count(DISTINCT block_hash) AS hashes, count(*) AS row_count
FROM token_transfers WHERE block_number IS NOT NULL GROUP BY block_number
HAVING count(DISTINCT block_hash) > 1
"""
EXTRACT_FUNNEL_BY_DAY_SQL = f"""
WITH raw AS (SELECT {UTC_DAY_SQL} AS block_date, count(*) AS raw_rows FROM token_transfers
             WHERE block_timestamp IS NOT NULL GROUP BY 1),
j AS (SELECT CAST(timezone('UTC', tt.block_timestamp) AS DATE) AS block_date, count(*) AS joined_rows
      FROM token_transfers tt JOIN tokens t ON tt.token_address = t.address
      WHERE tt.block_timestamp IS NOT NULL GROUP BY 1),
v AS (SELECT {UTC_DAY_SQL} AS block_date, count(*) AS valid_rows FROM ({VALID_JOINED_SQL}) x GROUP BY 1),
d AS (SELECT {UTC_DAY_SQL} AS block_date, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM ({VALID_JOINED_SQL}) y) z GROUP BY 1)
SELECT raw.block_date, raw.raw_rows, coalesce(j.joined_rows, 0) AS joined_rows,
       coalesce(v.valid_rows, 0) AS valid_rows, coalesce(d.distinct_rows, 0) AS distinct_rows
FROM raw LEFT JOIN j USING (block_date) LEFT JOIN v USING (block_date) LEFT JOIN d USING (block_date)
"""
HOT_TOKEN_ADDRESSES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transfers DESC, token_address) AS INTEGER) AS rank,
       token_address, transfers, transfers / (SELECT count(*) FROM token_transfers) AS share
FROM (SELECT token_address, count(*) AS transfers FROM token_transfers
      WHERE token_address IS NOT NULL GROUP BY 1)
ORDER BY transfers DESC, token_address LIMIT 10
"""
TARGET_RECONCILIATION_SQL = f"""
WITH exp AS (
  SELECT DISTINCT {TARGET_ROWS_SQL} FROM ({VALID_JOINED_SQL}) j
  WHERE {UTC_DAY_SQL} BETWEEN DATE '{RECONCILE_START}' AND DATE '{RECONCILE_END}'),
act AS (SELECT * FROM transfer_history
        WHERE {UTC_DAY_SQL} BETWEEN DATE '{RECONCILE_START}' AND DATE '{RECONCILE_END}'),
actd AS (SELECT DISTINCT * FROM act),
days AS (SELECT {UTC_DAY_SQL} AS block_date FROM exp UNION SELECT {UTC_DAY_SQL} FROM act),
t AS (SELECT {UTC_DAY_SQL} AS block_date, count(*) AS n FROM act GROUP BY 1),
x AS (SELECT {UTC_DAY_SQL} AS block_date, count(*) AS n FROM exp GROUP BY 1),
m AS (SELECT {UTC_DAY_SQL} AS block_date, count(*) AS n
      FROM (SELECT * FROM actd INTERSECT SELECT * FROM exp) q GROUP BY 1),
mi AS (SELECT {UTC_DAY_SQL} AS block_date, count(*) AS n
       FROM (SELECT * FROM exp EXCEPT SELECT * FROM actd) q GROUP BY 1),
ex AS (SELECT {UTC_DAY_SQL} AS block_date, count(*) AS n
       FROM (SELECT * FROM actd EXCEPT SELECT * FROM exp) q GROUP BY 1)
SELECT days.block_date, coalesce(t.n, 0) AS target_rows, coalesce(x.n, 0) AS expected_rows,
       coalesce(m.n, 0) AS matching_rows, coalesce(mi.n, 0) AS missing_rows,
       coalesce(ex.n, 0) AS extra_rows
FROM days LEFT JOIN t USING (block_date) LEFT JOIN x USING (block_date)
     LEFT JOIN m USING (block_date) LEFT JOIN mi USING (block_date) LEFT JOIN ex USING (block_date)
"""
TOKEN_DAILY_ACTIVITY_SQL = f"""
SELECT {UTC_DAY_SQL} AS block_date, token_address,
       count(DISTINCT (transaction_hash, log_index)) AS transfers,
       count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers,
       count(DISTINCT CASE WHEN from_address = '0x0000000000000000000000000000000000000000'
                           THEN (transaction_hash, log_index) END) AS mints
FROM (SELECT DISTINCT * FROM ({VALID_JOINED_SQL}) j) d
GROUP BY 1, 2
"""
TARGET_DUPLICATES_SQL = """
SELECT token_address, symbol, name, decimals, total_supply, from_address, to_address, value,
       transaction_hash, log_index, block_timestamp, block_number, block_hash, count(*) AS copies
FROM transfer_history GROUP BY ALL HAVING count(*) > 1
"""


def invalid_transfers_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every transfer row that cannot reach the target, with all its reasons.

    Only the quarantined rows are written: a small share of the transfers, kept with
    their reasons apart from the valid ones.
    """
    configure(spark)
    path = common.scratch_loader(spark, "quarantine").quarantine_path
    bad = audit.quarantined(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir))
    bad.write.mode("overwrite").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def unknown_token_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transfer token addresses matching no token row, with a normalised-match hint."""
    configure(spark)
    return audit.unknown_tokens(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir))


def token_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token addresses held by several rows: identical copies versus conflicting versions."""
    configure(spark)
    return audit.token_conflicts(common.tokens_full(spark, sf_dir))


def duplicate_transfer_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transfer rows delivered more than once, identical in every column."""
    configure(spark)
    return audit.repeated_rows(common.transfers(spark, sf_dir), TRANSFER_COLUMNS)


def block_hash_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Block numbers reported with more than one block hash."""
    configure(spark)
    return audit.block_hash_conflicts(common.transfers(spark, sf_dir))


def extract_funnel_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per day, the transfer rows surviving each stage: raw, joined, valid, distinct."""
    configure(spark)
    t = common.transfers(spark, sf_dir)
    k = common.tokens(spark, sf_dir)
    return audit.funnel_by_day(t, enrich(t, k), extract_all(t, k))


def hot_token_addresses(spark: SparkSession, sf_dir: str, k=10) -> DataFrame:
    """The token addresses carrying the most transfer rows, to size join skew."""
    configure(spark)
    return audit.hot_addresses(common.transfers(spark, sf_dir), k)


def approx_distinct_transfers_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-day sketch estimate of distinct valid transfers (hash, log index)."""
    configure(spark)
    rows = enrich(valid(common.transfers(spark, sf_dir)), common.tokens(spark, sf_dir))
    return audit.approx_distinct_by_day(rows)


def target_reconciliation(spark: SparkSession, sf_dir: str, start_date=RECONCILE_START,
                          end_date=RECONCILE_END) -> DataFrame:
    """Per day, target rows that match a fresh extract, rows missing and extra rows."""
    configure(spark)
    expected = extract_range(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir),
                             start_date, end_date)
    return audit.reconcile_by_day(common.history(spark, sf_dir), expected, start_date, end_date)


def target_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows held more than once in the keyless target."""
    configure(spark)
    return audit.repeated_rows(common.history(spark, sf_dir), TARGET_COLUMNS)


def token_daily_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per UTC day and token: transfers, distinct senders and receivers, and mints."""
    configure(spark)
    return audit.daily_activity(extract_all(common.transfers(spark, sf_dir),
                                            common.tokens(spark, sf_dir)))
