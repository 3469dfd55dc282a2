"""The target table: a Parquet table partitioned by the UTC date of block_timestamp.

Layout under a loader root (all on shared storage)::

    <root>/<namespace>/<table>/block_date=YYYY-MM-DD/part-*.parquet
    <root>/<namespace>/_pending/<table>/<run>/      staged replace of one run

Parquet has no DELETE, so a replace rewrites only the partitions its batch
touches. It stages the new content of those partitions first and then swaps them
in with a dynamic partition overwrite. Swapping is not atomic across
partitions: a stage stays until its swap has succeeded, and the next write to
the table finishes any stage an interrupted run left ready, so a retry reaches
the same table as one clean run.

A loader can take over an existing table of any layout as its *base*. Nothing of it
is copied or changed: a day is read from the base until a load rewrites that day,
and from then on from the day's own partition. Appended rows lie beside the base: a
partition with an ``_ADDED`` mark adds to its day instead of standing for it, and
loses the mark when a replace rewrites it.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import on_days, utc_date
from ledgerline.functions.reuse import per_context
from ledgerline.operators.replace import DEFAULT_KEYS, retained
from ledgerline.schemas import PARTITION_COLUMN, STORED_TARGET, TARGET, TARGET_COLUMNS
from ledgerline.sources.fs import Storage

READY = "_READY"
APPLIED = "_APPLIED"
ADDED = "_ADDED"
# Up to so many keys of a batch go to every task that looks for the rows they replace.
SHARED_KEYS = 1_000_000


@dataclass(frozen=True)
class LoaderConfig:
    """Where one loader keeps its target, lake, staging table and run log.

    ``base`` names an existing Parquet table with the target's columns, whose rows
    the target starts with.
    """

    root: str
    namespace: str = "crypto_eth"
    table: str = "token_transfers"
    width: int = 50
    base: str | None = None

    @property
    def namespace_path(self) -> str:
        return f"{self.root}/{self.namespace}"

    @property
    def target_path(self) -> str:
        return f"{self.namespace_path}/{self.table}"

    @property
    def pending_path(self) -> str:
        return f"{self.namespace_path}/_pending/{self.table}"

    @property
    def lake(self) -> str:
        return f"{self.root}/lake"

    @property
    def staging_path(self) -> str:
        return f"{self.root}/staging/stg_{self.table}"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine/{self.table}"


def new_run_id(label: str) -> str:
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{stamp}-{label}-{uuid.uuid4().hex[:8]}"


DEFAULT_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"


def with_partition(df: DataFrame) -> DataFrame:
    return df.select(*_partitioned_projection())


@per_context
def _partitioned_projection() -> list:
    return [F.col(c) for c in TARGET_COLUMNS] + [utc_date("block_timestamp").alias(PARTITION_COLUMN)]


def clustered(df: DataFrame, column: str = PARTITION_COLUMN) -> DataFrame:
    """Cluster rows by partition value before a partitioned write.

    Adaptive execution then coalesces small days and splits a hot day into
    several tasks by size, so each task writes about one file per day instead
    of every task writing a small file into every day it saw.
    """
    return df.hint("rebalance", column)


def partition_dir(path: str, day) -> str:
    value = DEFAULT_PARTITION_DIR if day is None else day.isoformat()
    return f"{path}/{PARTITION_COLUMN}={value}"


def read_partitions(spark: SparkSession, path: str, days: list,
                    schema=STORED_TARGET) -> DataFrame:
    """Rows of the given day partitions only; lists just those folders, not the table."""
    # One listing of the table folder instead of one existence check per day.
    existing = {d.rstrip("/").rsplit("/", 1)[-1] for d in Storage(spark).list_dirs(path)}
    dirs = [partition_dir(path, d) for d in days]
    present = [d for d in dirs if d.rsplit("/", 1)[-1] in existing]
    if not present:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*present)


def ensure_target(spark: SparkSession, config: LoaderConfig) -> bool:
    """Create the namespace and an empty target if absent; never alter an existing one.

    Returns True when the table was created. A target with a base exists already.
    """
    st = Storage(spark)
    if config.base or st.exists(config.target_path):
        return False
    st.mkdirs(config.namespace_path)
    empty = spark.createDataFrame([], STORED_TARGET)
    empty.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(config.target_path)
    return True


def adopt_rows(spark: SparkSession, config: LoaderConfig, rows: DataFrame) -> None:
    """Create a new target holding ``rows`` (an existing table's contents) in this layout."""
    Storage(spark).mkdirs(config.namespace_path)
    (clustered(with_partition(rows)).write.mode("errorifexists")
        .partitionBy(PARTITION_COLUMN).parquet(config.target_path))


def create_target(spark: SparkSession, config: LoaderConfig, rows: DataFrame, run_id: str) -> None:
    """Create the target with all its rows at once: it exists only when they are all written."""
    st, stage = Storage(spark), f"{config.namespace_path}/_new/{run_id}"
    try:
        adopt_rows(spark, replace(config, namespace=f"{config.namespace}/_new", table=run_id), rows)
        st.rename(stage, config.target_path)
    except Exception:
        st.delete_own(stage)
        raise


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_TARGET).parquet(path)


def day_of(partition: str) -> dt.date | None:
    value = partition.split("=", 1)[1]
    return None if value == DEFAULT_PARTITION_DIR else dt.date.fromisoformat(value)


def written_days(spark: SparkSession, config: LoaderConfig) -> tuple[list, list]:
    """Days with a partition: those that it holds whole, and those that it adds to. None is the undated one."""
    marked = {p.rsplit("/", 2)[-2] for p in Storage(spark).find(f"{config.target_path}/{PARTITION_COLUMN}=*/{ADDED}")}
    whole, added = [], []
    for path in Storage(spark).list_dirs(config.target_path):
        name = path.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(f"{PARTITION_COLUMN}="):
            (added if name in marked else whole).append(day_of(name))
    return whole, added


def in_days(days: list) -> Column:
    """Whether block_timestamp lies on one of the days; never null. None stands for a null timestamp."""
    ts, dated = F.col("block_timestamp"), [d for d in days if d is not None]
    found = ts.isNotNull() & on_days("block_timestamp", dated) if dated else F.lit(False)
    return found | ts.isNull() if None in days else found


def read_base(spark: SparkSession, config: LoaderConfig) -> DataFrame:
    return spark.read.schema(TARGET).parquet(config.base)


def read_target(spark: SparkSession, config: LoaderConfig) -> DataFrame:
    """The target's 13 columns."""
    if not config.base:
        return read_stored(spark, config.target_path).select(*TARGET_COLUMNS)
    whole, added = written_days(spark, config)
    rows = read_base(spark, config).where(~in_days(whole)) if whole else read_base(spark, config)
    if whole or added:
        rows = rows.unionByName(read_stored(spark, config.target_path).select(*TARGET_COLUMNS))
    return rows


def read_days(spark: SparkSession, config: LoaderConfig, days: list) -> DataFrame:
    """The target's rows of some days, with their partition column; reads no other days."""
    rows = read_partitions(spark, config.target_path, days)
    if config.base:
        whole, _ = written_days(spark, config)
        unwritten = [d for d in days if d not in whole]
        if unwritten:
            rows = rows.unionByName(with_partition(read_base(spark, config).where(in_days(unwritten))))
    return rows


def _swap_in(spark: SparkSession, config: LoaderConfig, stage: str) -> None:
    """Give the target the staged partitions.

    Those of days without a partition move as they are; the others are overwritten.
    A swap that stopped part-way goes on where it stopped.
    """
    st = Storage(spark)
    st.mkdirs(config.target_path)
    present = {folder.rstrip("/").rsplit("/", 1)[-1] for folder in st.list_dirs(config.target_path)}
    overwritten = False
    for folder in st.list_dirs(f"{stage}/data"):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        if name in present:
            overwritten = True
        else:
            st.rename(folder, f"{config.target_path}/{name}")
    if not overwritten:
        return
    (read_stored(spark, f"{stage}/data").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN).parquet(config.target_path))


def finish_pending(spark: SparkSession, config: LoaderConfig) -> list[str]:
    """Apply every stage an interrupted run left ready; returns the stages finished.

    They are marked as applied and stay on disk: a run removes only what it made itself.
    """
    st = Storage(spark)
    done = []
    for stage in st.list_dirs(config.pending_path):
        if st.exists(f"{stage}/{READY}") and not st.exists(f"{stage}/{APPLIED}"):
            (_move_in if st.exists(f"{stage}/added") else _swap_in)(spark, config, stage)
            st.write_text(f"{stage}/{APPLIED}", "")
            for run in json.loads(st.read_text(f"{stage}/{READY}"))["runs"]:
                log = f"{config.runs_path}/{run}.json"
                if st.exists(log):  # the run has now succeeded after all
                    record = json.loads(st.read_text(log)) | {"status": "succeeded", "error": None}
                    st.write_text(log, json.dumps(record) + "\n")
            done.append(stage)
    return done


def is_pending(spark: SparkSession, config: LoaderConfig, run_id: str) -> bool:
    """Whether the run stopped during its swap, so that the next write will finish it."""
    stage, st = f"{config.pending_path}/{run_id}", Storage(spark)
    return st.exists(f"{stage}/{READY}") and not st.exists(f"{stage}/{APPLIED}")


def _move_in(spark: SparkSession, config: LoaderConfig, stage: str) -> None:
    """Move a stage's added files into the partitions of their days.

    Every file has a name of its own and is moved whole, so a move that stopped
    part-way goes on where it stopped.
    """
    st = Storage(spark)
    whole, _ = written_days(spark, config) if config.base else ([], [])
    for folder in st.list_dirs(f"{stage}/added"):
        name = folder.rstrip("/").rsplit("/", 1)[-1]
        place = f"{config.target_path}/{name}"
        if config.base and day_of(name) not in whole:
            st.write_text(f"{place}/{ADDED}", "")
        st.mkdirs(place)
        for file in st.find(f"{folder}/part-*"):
            st.rename(file, f"{place}/{file.rsplit('/', 1)[-1]}")


def add_rows(spark: SparkSession, config: LoaderConfig, batch: DataFrame, new_only: bool = False,
             run_id: str | None = None, expected_rows: int | None = None) -> int:
    """Add a batch to the target without removing or rewriting anything; returns the rows added.

    With ``new_only``, rows of a block timestamp that the target holds already are
    left out, so a second run adds nothing. The rows are staged first: a value that
    does not fit raises before the target changes, and if adding them stops
    half-way, the next write to the target adds the rest.
    """
    st, run_id = Storage(spark), run_id or new_run_id("append")
    stage = f"{config.pending_path}/{run_id}"
    finish_pending(spark, config)
    try:
        rows = with_partition(batch)
        if new_only:
            rows.write.parquet(f"{stage}/batch")
            rows = read_stored(spark, f"{stage}/batch")
            count, days = rows.count(), [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
            rows = retained(rows, read_days(spark, config, days))
        clustered(rows).write.partitionBy(PARTITION_COLUMN).parquet(f"{stage}/added")
        added = read_stored(spark, f"{stage}/added").count()
        count = count if new_only else added
        if expected_rows is not None and count != expected_rows:
            raise BatchCountMismatch(f"batch holds {count} rows, {expected_rows} were exported")
        st.write_text(f"{stage}/{READY}", json.dumps({"runs": [run_id]}))
    except Exception:
        st.delete_own(stage)
        raise
    _move_in(spark, config, stage)
    st.delete_own(stage)
    return added


def append(spark: SparkSession, config: LoaderConfig, batch: DataFrame) -> int:
    """Add rows without removing or merging anything; existing files stay untouched."""
    return add_rows(spark, config, batch)


class BatchCountMismatch(RuntimeError):
    """The batch read back holds another number of rows than was exported."""


def stage_replace(spark: SparkSession, config: LoaderConfig, batch: DataFrame,
                  keys: Sequence[str] = DEFAULT_KEYS, whole_days: bool = False,
                  run_id: str | None = None, expected_rows: int | None = None,
                  runs: Sequence[str] = (), by_day: bool = False) -> tuple[str | None, int]:
    """Stage the new content of every partition a replace of ``batch`` touches.

    Returns ``(stage, batch_rows)``; the stage is None for an empty batch, which
    changes nothing. The batch is materialised first, so width and range checks
    raise here, before the target changes. Only the target partitions of the
    batch's days are read: with the default key (the exact block_timestamp) the
    key determines the partition, so this pruning is exact. With
    ``expected_rows``, a batch of any other size fails before the target changes.
    ``runs`` are the logged runs that the replace completes, if it serves several.
    ``by_day`` says that the batch comes from files of one day each, so that it can be
    written as it is. The batch's own files become part of the new content.
    """
    if not whole_days and PARTITION_COLUMN not in keys and "block_timestamp" not in keys:
        raise ValueError("replace keys must determine the block_date partition")
    st = Storage(spark)
    finish_pending(spark, config)
    run_id = run_id or new_run_id("replace")
    stage = f"{config.pending_path}/{run_id}"
    try:
        # The write itself reports the batch's row count and its touched days (a
        # calendar-bounded set), so no separate job scans the batch for them.
        seen = Observation(f"batch_{uuid.uuid4().hex[:8]}")
        day = F.col(PARTITION_COLUMN)
        rows_by_day = with_partition(batch) if by_day else clustered(with_partition(batch))
        (rows_by_day.observe(
            seen, F.count(F.lit(1)).alias("rows"), F.collect_set(day).alias("days"), F.max(day.isNull()).alias("undated"),
            F.approx_count_distinct(F.struct(*keys)).alias("keys"))
            .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(f"{stage}/batch"))
        stats = seen.get
        rows = int(stats["rows"])
        if expected_rows is not None and rows != expected_rows:
            raise BatchCountMismatch(f"batch holds {rows} rows, {expected_rows} were exported")
        if rows == 0:
            st.delete_own(stage)
            return None, 0
        days = sorted(stats["days"]) + ([None] if stats["undated"] else [])
        staged_batch = read_stored(spark, f"{stage}/batch")
        current = read_days(spark, config, days)
        if stats["keys"] <= SHARED_KEYS:
            staged_batch = F.broadcast(staged_batch)
        kept = current.where(F.col(PARTITION_COLUMN).isNull()) if whole_days else retained(current, staged_batch, keys)
        clustered(kept).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(f"{stage}/data")
        for folder in st.list_dirs(f"{stage}/batch"):
            place = f"{stage}/data/{folder.rstrip('/').rsplit('/', 1)[-1]}"
            if st.exists(place):
                for file in st.find(f"{folder}/part-*"):
                    st.rename(file, f"{place}/{file.rsplit('/', 1)[-1]}")
            else:
                st.rename(folder, place)
        st.write_text(f"{stage}/{READY}", json.dumps(
            {"runs": list(runs) or [run_id], "days": [None if d is None else d.isoformat() for d in days],
             "written_at": dt.datetime.now(dt.timezone.utc).isoformat()}))
    except Exception:
        st.delete_own(stage)
        raise
    return stage, rows


def swap_in(spark: SparkSession, config: LoaderConfig, stage: str) -> None:
    """Overwrite the staged partitions in the target, then remove the stage."""
    _swap_in(spark, config, stage)
    Storage(spark).delete_own(stage)


def replace_into(spark: SparkSession, config: LoaderConfig, batch: DataFrame,
                 keys: Sequence[str] = DEFAULT_KEYS, whole_days: bool = False,
                 run_id: str | None = None, expected_rows: int | None = None,
                 runs: Sequence[str] = (), by_day: bool = False) -> int:
    """Persist a replace of ``batch`` into the target; returns the batch row count.

    Target rows whose key occurs in the batch go (all rows of a touched day with
    ``whole_days``), the batch is added, other partitions stay untouched. A stage
    whose swap fails stays ready, and the next write to the target finishes it.
    """
    stage, rows = stage_replace(spark, config, batch, keys, whole_days, run_id, expected_rows, runs, by_day)
    if stage is not None:
        swap_in(spark, config, stage)
    return rows


def rewrite_days(spark: SparkSession, config: LoaderConfig, rows: DataFrame, run_id: str) -> None:
    """Give days new content: all their rows, with their partition column. Other days stay untouched.

    The rows are staged first, so whatever fails in them leaves the target as it was.
    Call :func:`finish_pending` before reading the rows from the target.
    """
    st, stage = Storage(spark), f"{config.pending_path}/{run_id}"
    try:
        clustered(rows).write.partitionBy(PARTITION_COLUMN).parquet(f"{stage}/data")
        st.write_text(f"{stage}/{READY}", json.dumps({"runs": [run_id]}))
    except Exception:
        st.delete_own(stage)
        raise
    swap_in(spark, config, stage)


def register_in_catalog(spark: SparkSession, config: LoaderConfig) -> str:
    """Expose the target to SQL as ``<namespace>.<table>`` in the session catalog.

    Creates the database and an external Parquet table over the target's location
    only when missing, then picks up partitions written since. Returns the name.
    A target with a base lies in two places, which no single table definition covers.
    """
    if config.base:
        raise ValueError("a target with a base table cannot be registered; adopt its rows first")
    name = f"{config.namespace}.{config.table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {config.namespace} LOCATION '{config.namespace_path}'")
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_TARGET.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{config.target_path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    return name
