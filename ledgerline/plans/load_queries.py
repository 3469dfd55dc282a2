"""Load jobs over a folder of source tables, each returning the target afterwards.

Every job gets a fresh loader workspace whose target starts as the rows of the
folder's transfer_history table; it then runs the load exactly as a scheduled
run would (staging, lake object, read-back, checks, replace) and returns the
target's 13 columns. A failed run leaves the target as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import common, runs
from ledgerline.plans.extract import DEFAULT_START
from ledgerline.plans.extract_queries import (CAP_ORDER_SQL, CONFORMED_COLUMNS_SQL,
                                              REJECTED_BY_TARGET_SQL, UTC_DAY_SQL, VALID_JOINED_SQL)
from ledgerline.plans.loads import (ADD_NEW, REPLACE_DAYS, append_day, bootstrap, read_run_log,
                                    rebuild_from_lake, reload_lake_object, repair_amounts,
                                    run_backfill, run_daily, settled)
from ledgerline.plans.refresh import refresh_tokens
from ledgerline.session import configure
from ledgerline.sources.target import ensure_target as _ensure_target
from ledgerline.sources.target import read_target

DEFAULT_LOAD_DAY = "2024-04-08"
DEFAULT_END = "2024-04-10"

ENSURE_TARGET_SQL = "SELECT * FROM transfer_history"


def _loaded(extract_sql: str) -> str:
    """Target after replacing by block timestamp with a checked batch (unchanged on failure)."""
    return f"""
WITH e AS ({extract_sql}),
bad AS (SELECT count(*) AS n FROM e WHERE {REJECTED_BY_TARGET_SQL}),
b AS (SELECT {CONFORMED_COLUMNS_SQL} FROM e WHERE (SELECT n FROM bad) = 0)
SELECT * FROM transfer_history h
WHERE h.block_timestamp IS NULL
   OR NOT EXISTS (SELECT 1 FROM b WHERE b.block_timestamp = h.block_timestamp)
UNION ALL SELECT * FROM b
"""


def _day_sql(day: str) -> str:
    return f"SELECT DISTINCT * FROM ({VALID_JOINED_SQL}) j WHERE {UTC_DAY_SQL} = DATE '{day}'"


def _range_sql(start: str, end: str) -> str:
    return (f"SELECT DISTINCT * FROM ({VALID_JOINED_SQL}) j "
            f"WHERE {UTC_DAY_SQL} BETWEEN DATE '{start}' AND DATE '{end}'")


DAILY_LOAD_SQL = _loaded(_day_sql(DEFAULT_LOAD_DAY))
DAILY_LOAD_RETRY_SQL = DAILY_LOAD_SQL
DAILY_LOAD_CAPPED_SQL = _loaded(f"SELECT * FROM ({_day_sql(DEFAULT_LOAD_DAY)}) d {CAP_ORDER_SQL} LIMIT 10")
BACKFILL_LOAD_SQL = _loaded(_range_sql(DEFAULT_START, DEFAULT_END))
BACKFILL_LOAD_CAPPED_SQL = _loaded(
    f"SELECT * FROM ({_range_sql(DEFAULT_START, DEFAULT_END)}) d {CAP_ORDER_SQL} LIMIT 10")
_WIDE_REJECTED_SQL = REJECTED_BY_TARGET_SQL.replace("50", "100")
DAILY_LOAD_WHOLE_DAY_SQL = f"""
WITH e AS ({_day_sql(DEFAULT_LOAD_DAY)}),
bad AS (SELECT count(*) AS n FROM e WHERE {REJECTED_BY_TARGET_SQL}),
b AS (SELECT {CONFORMED_COLUMNS_SQL} FROM e WHERE (SELECT n FROM bad) = 0)
SELECT * FROM transfer_history WHERE block_timestamp IS NULL OR (SELECT count(*) FROM b) = 0
   OR CAST(timezone('UTC', block_timestamp) AS DATE) <> DATE '{DEFAULT_LOAD_DAY}'
UNION ALL SELECT * FROM b
"""
BACKFILL_LOAD_INSERT_ONLY_SQL = f"""
WITH e AS ({_range_sql(DEFAULT_START, DEFAULT_END)}),
bad AS (SELECT count(*) AS n FROM e WHERE {_WIDE_REJECTED_SQL}),
b AS (SELECT {CONFORMED_COLUMNS_SQL.replace("50", "100")} FROM e WHERE (SELECT n FROM bad) = 0)
SELECT * FROM transfer_history
UNION ALL
SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM transfer_history h WHERE h.block_timestamp = b.block_timestamp)
"""
REPAIR_TARGET_AMOUNTS_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', block_timestamp) AS DATE) AS d FROM transfer_history
              WHERE value = 'value' AND block_timestamp IS NOT NULL),
e AS (SELECT DISTINCT *, {UTC_DAY_SQL} AS d FROM ({VALID_JOINED_SQL}) j WHERE {UTC_DAY_SQL} IN (SELECT d FROM days)),
b AS (SELECT {CONFORMED_COLUMNS_SQL.replace("50", "100")} FROM e
      WHERE d NOT IN (SELECT d FROM e WHERE {_WIDE_REJECTED_SQL}))
SELECT * FROM transfer_history h
WHERE h.block_timestamp IS NULL OR NOT EXISTS (SELECT 1 FROM b WHERE b.block_timestamp = h.block_timestamp)
UNION ALL SELECT * FROM b
"""
# Uncapped, the daily step of a bootstrap replaces that day's rows with the same rows.
BOOTSTRAP_LOAD_SQL = BACKFILL_LOAD_SQL
APPEND_LOAD_SQL = f"""
WITH e AS ({_day_sql(DEFAULT_LOAD_DAY)}),
bad AS (SELECT count(*) AS n FROM e WHERE {REJECTED_BY_TARGET_SQL})
SELECT * FROM transfer_history
UNION ALL SELECT {CONFORMED_COLUMNS_SQL} FROM e WHERE (SELECT n FROM bad) = 0
"""
STAGING_AFTER_RUNS_SQL = f"""
WITH last AS (SELECT * FROM load_runs ORDER BY requested_at DESC, run_id DESC LIMIT 1),
e AS (SELECT DISTINCT * FROM ({VALID_JOINED_SQL}) j),
pick AS (
  SELECT e.*, row_number() OVER ({CAP_ORDER_SQL}) AS rn, last.query_limit AS n
  FROM e, last
  WHERE CASE WHEN last.run_kind = 'backfill'
             THEN {UTC_DAY_SQL} BETWEEN coalesce(last.start_date, DATE '{DEFAULT_START}') AND last.ds
             ELSE {UTC_DAY_SQL} = last.ds END)
SELECT * EXCLUDE (rn, n) FROM pick WHERE n IS NULL OR rn <= n
"""
# A longer value would fail the run; the source has none beyond 100 characters.
REFRESH_TOKEN_DETAILS_SQL = """
WITH versions AS (SELECT DISTINCT address, symbol, name, decimals, total_supply FROM tokens),
sole AS (SELECT address, min(symbol) AS symbol, min(name) AS name, min(decimals) AS decimals, min(total_supply) AS total_supply
         FROM versions WHERE address IS NOT NULL GROUP BY address HAVING count(*) = 1)
SELECT h.token_address,
       CASE WHEN o.address IS NULL THEN h.symbol ELSE o.symbol END AS symbol,
       CASE WHEN o.address IS NULL THEN h.name ELSE o.name END AS name,
       CASE WHEN o.address IS NULL THEN h.decimals ELSE o.decimals END AS decimals,
       CASE WHEN o.address IS NULL THEN h.total_supply ELSE o.total_supply END AS total_supply,
       h.from_address, h.to_address, h.value, h.transaction_hash, h.log_index, h.block_timestamp, h.block_number, h.block_hash
FROM transfer_history h LEFT JOIN sole o ON o.address = h.token_address
"""
MISSED_DAYS_SQL = """
WITH b AS (SELECT min(ds) AS lo, max(ds) AS hi FROM load_runs),
every AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
cov AS (
  SELECT ds AS d FROM load_runs WHERE run_kind = 'daily'
  UNION
  SELECT CAST(unnest(generate_series(coalesce(start_date, DATE '2023-04-01'), ds, INTERVAL 1 DAY)) AS DATE)
  FROM load_runs WHERE run_kind <> 'daily' AND coalesce(start_date, DATE '2023-04-01') <= ds)
SELECT d AS missed_date FROM every WHERE d NOT IN (SELECT d FROM cov)
"""


def _target(spark, config) -> DataFrame:
    return read_target(spark, config)


def daily_load(spark: SparkSession, sf_dir: str, ds=DEFAULT_LOAD_DAY, width=50) -> DataFrame:
    """Load one day, replacing target rows that share a block timestamp with it."""
    config = common.loader_over_history(spark, sf_dir, "daily-load", width)
    settled(run_daily(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir), ds))
    return _target(spark, config)


def daily_load_capped(spark: SparkSession, sf_dir: str, ds=DEFAULT_LOAD_DAY, limit=10,
                      width=50) -> DataFrame:
    """The daily load with a row cap; only the capped rows' timestamps are replaced."""
    config = common.loader_over_history(spark, sf_dir, "daily-load-capped", width)
    settled(run_daily(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir), ds, limit))
    return _target(spark, config)


def backfill_load(spark: SparkSession, sf_dir: str, start_date=DEFAULT_START, ds=DEFAULT_END,
                  width=50) -> DataFrame:
    """Bulk-load a date range in one job, replacing rows that share a block timestamp."""
    config = common.loader_over_history(spark, sf_dir, "backfill-load", width)
    settled(run_backfill(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir),
                 start_date, ds))
    return _target(spark, config)


def backfill_load_wide(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The range backfill into a target that also holds the longest amounts."""
    return backfill_load(spark, sf_dir, width=100)


def daily_load_literal_value(spark: SparkSession, sf_dir: str, ds=DEFAULT_LOAD_DAY, width=50) -> DataFrame:
    """The daily load with the text 'value' for every amount, as older loads left them."""
    config = common.loader_over_history(spark, sf_dir, "daily-load-literal", width)
    settled(run_daily(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir), ds,
                      literal_value=True))
    return _target(spark, config)


def daily_load_whole_day(spark: SparkSession, sf_dir: str, ds=DEFAULT_LOAD_DAY, width=50) -> DataFrame:
    """The daily load that drops all target rows of its day, whatever their time of day."""
    config = common.loader_over_history(spark, sf_dir, "daily-load-whole-day", width)
    settled(run_daily(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir), ds,
                      apply=REPLACE_DAYS))
    return _target(spark, config)


def backfill_load_insert_only(spark: SparkSession, sf_dir: str, start_date=DEFAULT_START, ds=DEFAULT_END,
                              width=100) -> DataFrame:
    """The range backfill that only adds rows, of block timestamps that the target lacks."""
    config = common.loader_over_history(spark, sf_dir, "backfill-insert-only", width)
    settled(run_backfill(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir),
                         start_date, ds, apply=ADD_NEW))
    return _target(spark, config)


def repair_target_amounts(spark: SparkSession, sf_dir: str, width=100) -> DataFrame:
    """Load again, into the stored target, the days that hold the text 'value' for an amount."""
    config = common.loader_over_history(spark, sf_dir, "repair-amounts", width)
    settled(*repair_amounts(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir)))
    return _target(spark, config)


def rebuild_target_from_lake(spark: SparkSession, sf_dir: str, width=50) -> DataFrame:
    """The target rebuilt from the lake's object versions alone."""
    config = common.scratch_loader(spark, "rebuild", width)
    rebuild_from_lake(spark, config, common.lake_files(spark, sf_dir))
    return _target(spark, config)


def backfill_load_capped(spark: SparkSession, sf_dir: str, start_date=DEFAULT_START,
                         ds=DEFAULT_END, limit=10, width=50) -> DataFrame:
    """The range backfill with a row cap."""
    config = common.loader_over_history(spark, sf_dir, "backfill-load-capped", width)
    settled(run_backfill(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir),
                 start_date, ds, limit))
    return _target(spark, config)


def bootstrap_load(spark: SparkSession, sf_dir: str, start_date=DEFAULT_START, ds=DEFAULT_END,
                   limit=None, width=50) -> DataFrame:
    """Create the target, backfill the range, then load its last day; stop at a failure."""
    config = common.loader_over_history(spark, sf_dir, "bootstrap-load", width)
    settled(*bootstrap(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir),
              start_date, ds, limit))
    return _target(spark, config)


def append_load(spark: SparkSession, sf_dir: str, ds=DEFAULT_LOAD_DAY, width=50) -> DataFrame:
    """Add one day's conformed batch to the target; nothing removed or merged."""
    config = common.loader_over_history(spark, sf_dir, "append-load", width)
    settled(append_day(spark, config, common.transfers(spark, sf_dir), common.tokens(spark, sf_dir), ds))
    return _target(spark, config)


def ensure_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create the target only when missing; an existing target keeps its rows exactly."""
    config = common.loader_over_history(spark, sf_dir, "ensure-target")
    _ensure_target(spark, config)
    return _target(spark, config)


def reload_from_lake(spark: SparkSession, sf_dir: str, file_name=None, width=50) -> DataFrame:
    """Load the current version of a lake object into the target, without the source.

    By default it is the object written last that loads cleanly. The run fails (and
    the target keeps its rows) when no version exists or the current version holds a
    malformed record.
    """
    config = common.loader_over_history(spark, sf_dir, "reload-from-lake", width)
    settled(reload_lake_object(spark, config, common.lake_files(spark, sf_dir), file_name))
    return _target(spark, config)


def run_replay(spark: SparkSession, sf_dir: str, width=50) -> DataFrame:
    """Apply the requested runs in order to the target and return the final target."""
    config = common.loader_over_history(spark, sf_dir, "run-replay", width)
    settled(*runs.replay(spark, config, common.load_runs(spark, sf_dir), common.transfers(spark, sf_dir),
                         common.tokens(spark, sf_dir)))
    return _target(spark, config)


def run_outcomes(spark: SparkSession, sf_dir: str, width=50) -> DataFrame:
    """Replay the requested runs and report each run's outcome from the run log.

    One row per run the series executed (a set-up contributes its backfill and,
    when that succeeds, its daily step), in execution order: the request it
    serves, what it loaded, whether it succeeded, how many batch rows it applied,
    and the first line of its error.
    """
    config = common.loader_over_history(spark, sf_dir, "run-outcomes", width)
    results = runs.replay(spark, config, common.load_runs(spark, sf_dir),
                          common.transfers(spark, sf_dir), common.tokens(spark, sf_dir))
    settled(*results)
    order = {r.run_id: i for i, r in enumerate(results, start=1)}
    log = read_run_log(spark, config)
    steps = spark.createDataFrame(list(order.items()), "run_id string, step int")
    return (log.join(steps, "run_id").select(
        "step", "request_id", "run_kind", "label", "ds", "start_date", "query_limit", "status",
        "batch_rows", F.split("error", "\n")[0].alias("error")))


def catch_up_missed_days(spark: SparkSession, sf_dir: str, width=50) -> DataFrame:
    """Replay the requested runs, then load every missed day so the target has no gaps."""
    config = common.loader_over_history(spark, sf_dir, "catch-up", width)
    requests = common.load_runs(spark, sf_dir)
    t, k = common.transfers(spark, sf_dir), common.tokens(spark, sf_dir)
    settled(*runs.replay(spark, config, requests, t, k))
    settled(*runs.catch_up(spark, config, requests, t, k))
    return _target(spark, config)


def staging_after_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The staging table as the run series leaves it: the last run's extract."""
    configure(spark)
    return runs.last_staging(common.load_runs(spark, sf_dir), common.transfers(spark, sf_dir),
                             common.tokens(spark, sf_dir))


def missed_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days that no requested run covers, since daily runs do not catch up."""
    configure(spark)
    return runs.missed_days(common.load_runs(spark, sf_dir))


def refresh_token_details(spark: SparkSession, sf_dir: str, width=100) -> DataFrame:
    """The stored transfers with their tokens' present details."""
    config = common.loader_over_history(spark, sf_dir, "refresh-tokens", width)
    refresh_tokens(spark, config, common.tokens(spark, sf_dir))
    return read_target(spark, config)
