"""Load jobs: daily, backfill, bootstrap, append and reload from the lake.

Each load runs the same chain as the loader it replaces::

    extract -> staging table -> lake object -> typed read-back -> conform -> replace

The staging table holds the run's extract; the lake object is exported from it
and read back with the fixed schema, so the target receives exactly what the lake
holds. Conforming (widths, 32-bit integers) raises before the target changes. A
failed run changes nothing in the target and is recorded in the run log.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.conform import misfit, target_columns
from ledgerline.functions.dates import as_date, utc_date
from ledgerline.operators.extract import LITERAL_AMOUNT
from ledgerline.plans.extract import DEFAULT_START, extract_all, extract_day, extract_days, extract_range
from ledgerline.schemas import PARTITION_COLUMN, RUN_LOG, STAGING, STAGING_COLUMNS, TARGET
from ledgerline.sources.fs import Storage
from ledgerline.sources.jdbc import ensure_jdbc_target, replace_jdbc
from ledgerline.sources.lake import (audit_bodies, current_versions, export_csv, export_days, load_csv,
                                     parse_bodies)
from ledgerline.sources.staging import read_staging, write_staging
from ledgerline.sources.target import (LoaderConfig, add_rows, clustered, create_target, ensure_target,
                                       is_pending, new_run_id, read_target, replace_into)

BACKFILL_LABEL = "backfill"
# Up to so many token rows, a few hundred bytes each, go to every task instead of all transfers moving to their tokens.
SHARED_TOKENS = 2_000_000


@dataclass
class RunResult:
    run_id: str
    kind: str
    label: str
    status: str = "succeeded"
    error: str | None = None
    batch_rows: int | None = None
    ds: dt.date | None = None
    start_date: dt.date | None = None
    query_limit: int | None = None
    request_id: int | None = None
    started_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))
    finished_at: dt.datetime | None = None
    cause: Exception | None = None

    @property
    def ok(self) -> bool:
        return self.status == "succeeded"


def conform(staged: DataFrame, width: int | None) -> DataFrame:
    """Staging rows as target rows; with a width, a value that does not fit raises."""
    return staged.select(*target_columns(width))


def shared_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens to join with transfers that keep their order; a table too large for that joins as any other."""
    return F.broadcast(tokens) if tokens.count() <= SHARED_TOKENS else tokens


def record_run(spark: SparkSession, config: LoaderConfig, result: RunResult) -> None:
    """Append one JSON record of the run to the run log (one small file per run)."""
    result.finished_at = dt.datetime.now(dt.timezone.utc)

    def iso(v):
        return v.isoformat() if v is not None else None

    record = {"run_id": result.run_id, "request_id": result.request_id, "run_kind": result.kind, "label": result.label,
              "ds": iso(result.ds), "start_date": iso(result.start_date),
              "query_limit": result.query_limit, "status": result.status, "error": result.error,
              "batch_rows": result.batch_rows, "started_at": iso(result.started_at),
              "finished_at": iso(result.finished_at)}
    Storage(spark).write_text(f"{config.runs_path}/{result.run_id}.json", json.dumps(record) + "\n")


def read_run_log(spark: SparkSession, config: LoaderConfig) -> DataFrame:
    return spark.read.schema(RUN_LOG).json(config.runs_path)


#: Errors that say that the data does not fit, after which the target keeps its rows.
DATA_ERRORS = ("value too long for column", "value out of 32-bit range", "malformed record", "MALFORMED")


def fail(spark: SparkSession, config: LoaderConfig, result: RunResult, cause: Exception,
         stage: str | None = None) -> None:
    """Note a run's failure; a run stopped during its swap is pending, since the next write finishes it."""
    result.status = "pending" if is_pending(spark, config, stage or result.run_id) else "failed"
    result.error, result.cause = str(cause).strip() or type(cause).__name__, cause


def settled(*results: RunResult) -> None:
    """Raise what stopped a run, unless its data did not fit."""
    for result in results:
        if result.cause is not None and not any(text in str(result.cause) for text in DATA_ERRORS):
            raise result.cause


def completed(*results: RunResult) -> None:
    """Raise what stopped a run, whatever it was."""
    for result in results:
        if not result.ok:
            raise result.cause or RuntimeError(result.error)


#: What a load does with the target rows that its batch meets.
REPLACE = replace_into
REPLACE_DAYS = partial(replace_into, whole_days=True)
ADD_NEW = partial(add_rows, new_only=True)


def load_extract(spark: SparkSession, config: LoaderConfig, extract: DataFrame, label: str,
                 result: RunResult, apply: Callable[..., int] = REPLACE) -> RunResult:
    """Stage, export, read back, conform and apply one extract."""
    try:
        ensure_target(spark, config)
        extracted = write_staging(extract, config.staging_path)
        export_csv(read_staging(spark, config.staging_path), config.lake, label)
        batch = conform(load_csv(spark, config.lake, label), config.width)
        # The lake object must give back exactly the rows exported from staging.
        result.batch_rows = apply(spark, config, batch, run_id=result.run_id, expected_rows=extracted)
    except Exception as exc:
        fail(spark, config, result, exc)
    record_run(spark, config, result)
    return result


def run_daily(spark: SparkSession, config: LoaderConfig, transfers: DataFrame, tokens: DataFrame,
              ds, limit: int | None = None, literal_value: bool = False,
              request_id: int | None = None, apply: Callable[..., int] = REPLACE) -> RunResult:
    """Load one UTC day, by default replacing target rows that share a block timestamp with it."""
    day = as_date(ds)
    label = day.isoformat()
    result = RunResult(new_run_id(label), "daily", label, ds=day, query_limit=limit,
                       request_id=request_id)
    return load_extract(spark, config, extract_day(transfers, tokens, day, limit, literal_value),
                        label, result, apply)


def run_backfill(spark: SparkSession, config: LoaderConfig, transfers: DataFrame,
                 tokens: DataFrame, start=DEFAULT_START, end=None, limit: int | None = None,
                 literal_value: bool = False, request_id: int | None = None,
                 apply: Callable[..., int] = REPLACE) -> RunResult:
    """Bulk-load a date range in one job under the label ``backfill``."""
    s, e = as_date(start), as_date(end or dt.datetime.now(dt.timezone.utc))
    result = RunResult(new_run_id(BACKFILL_LABEL), "backfill", BACKFILL_LABEL, ds=e,
                       start_date=s, query_limit=limit, request_id=request_id)
    return load_extract(spark, config, extract_range(transfers, shared_tokens(tokens), s, e, limit, literal_value),
                        BACKFILL_LABEL, result, apply)


def run_full_backfill(spark: SparkSession, config: LoaderConfig, transfers: DataFrame,
                      tokens: DataFrame) -> RunResult:
    """Bulk-load every date of the source in one job."""
    result = RunResult(new_run_id(BACKFILL_LABEL), "backfill", BACKFILL_LABEL)
    return load_extract(spark, config, extract_all(transfers, shared_tokens(tokens)), BACKFILL_LABEL, result)


def export_by_day(spark: SparkSession, config: LoaderConfig, extract: DataFrame, days: list) -> DataFrame:
    """Write an extract of some days to the staging table, and each of the days as its lake object.

    A day without rows gets an empty object. Returns the staged rows with their day.
    """
    staged = f"{config.staging_path}_days"
    (clustered(extract.withColumn(PARTITION_COLUMN, utc_date("block_timestamp")))
        .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(staged))
    schema = T.StructType(STAGING.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])
    rows = spark.read.schema(schema).parquet(staged)
    export_days(rows, config.lake, days, PARTITION_COLUMN)
    return rows


def run_days(spark: SparkSession, config: LoaderConfig, transfers: DataFrame, tokens: DataFrame,
             days: Iterable, request_ids: dict | None = None) -> list[RunResult]:
    """Load several UTC days as their daily loads would, but in one job.

    The days are extracted together and checked apart: those whose values all fit
    are replaced in one swap, the others keep their target rows. Each day gets its
    own lake object and its own record in the run log.
    """
    days = list(dict.fromkeys(as_date(d) for d in days))
    results = {d: RunResult(new_run_id(d.isoformat()), "daily", d.isoformat(), ds=d,
                            request_id=(request_ids or {}).get(d)) for d in days}
    if not days:
        return []
    swap = new_run_id("days")
    try:
        ensure_target(spark, config)
        rows = export_by_day(spark, config, extract_days(transfers, shared_tokens(tokens), days), days)
        checks = rows.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"), F.min(misfit(config.width)).alias("error"))
        for check in checks.collect():
            result = results[check[PARTITION_COLUMN]]
            result.batch_rows = check["rows"]
            if check["error"]:
                result.status, result.error, result.batch_rows = "failed", check["error"], None
        good = [r for r in results.values() if r.batch_rows]
        if good:
            batch = conform(load_csv(spark, config.lake, [r.label for r in good]), config.width)
            replace_into(spark, config, batch, run_id=swap, expected_rows=sum(r.batch_rows for r in good),
                         runs=[r.run_id for r in good], by_day=True)
    except Exception as exc:
        for result in results.values():
            if result.ok:
                fail(spark, config, result, exc, swap)
    for result in results.values():
        result.batch_rows = 0 if result.ok and result.batch_rows is None else result.batch_rows
        record_run(spark, config, result)
    return list(results.values())


def repair_amounts(spark: SparkSession, config: LoaderConfig, transfers: DataFrame,
                   tokens: DataFrame) -> list[RunResult]:
    """Load again every day that has target rows with the text 'value' instead of an amount."""
    broken = read_target(spark, config).where(F.col("value") == LITERAL_AMOUNT).where("block_timestamp IS NOT NULL")
    days = [r[0] for r in broken.select(utc_date("block_timestamp")).distinct().collect()]
    return run_days(spark, config, transfers, tokens, days)


def bootstrap(spark: SparkSession, config: LoaderConfig, transfers: DataFrame, tokens: DataFrame,
              start=DEFAULT_START, ds=None, limit: int | None = None,
              request_id: int | None = None) -> list[RunResult]:
    """Create the target, backfill ``start`` to ``ds``, then load ``ds``; stop at a failure."""
    ensure_target(spark, config)
    results = [run_backfill(spark, config, transfers, tokens, start, ds, limit,
                            request_id=request_id)]
    if results[-1].ok:
        results.append(run_daily(spark, config, transfers, tokens, ds, limit,
                                 request_id=request_id))
    return results


def append_day(spark: SparkSession, config: LoaderConfig, transfers: DataFrame,
               tokens: DataFrame, ds) -> RunResult:
    """Add one day's conformed extract to the target; nothing is removed or merged."""
    day = as_date(ds)
    label = day.isoformat()
    result = RunResult(new_run_id(label), "append", label, ds=day)
    try:
        ensure_target(spark, config)
        batch = conform(extract_day(transfers, tokens, day), config.width)
        result.batch_rows = add_rows(spark, config, batch, run_id=result.run_id)
    except Exception as exc:
        fail(spark, config, result, exc)
    record_run(spark, config, result)
    return result


def parsed_once(spark: SparkSession, config: LoaderConfig, lake_files: DataFrame, run_id: str) -> DataFrame:
    """The records of object bodies, written once to the loader's workspace."""
    records = parse_bodies(lake_files)
    path = f"{config.root}/lake_records/{run_id}"
    records.write.parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def reload_lake_object(spark: SparkSession, config: LoaderConfig, lake_files: DataFrame,
                       file_name: str | None = None) -> RunResult:
    """Load the current version of a lake object (bodies held in a table) into the target.

    Without a name, it is the object written last of those whose current version
    loads cleanly. The run fails, leaving the target as it was, when there is no such
    version or it holds a malformed record.
    """
    label = file_name or "latest"
    result = RunResult(new_run_id("reload"), "reload", label)
    try:
        ensure_target(spark, config)
        named = lake_files if file_name is None else lake_files.where(F.col("file_name") == file_name)
        current = current_versions(named).select("file_id", "written_at")
        versions = named.drop("written_at").join(current, "file_id")
        records = parsed_once(spark, config, versions, result.run_id)
        status = audit_bodies(versions, records).join(current, "file_id")
        if file_name is None:
            status = status.where("accepted")
        found = status.orderBy(F.desc("written_at"), F.desc("file_id")).first()
        if found is None or not found["accepted"]:
            why = "no version of the object" if found is None else \
                f"record {found['first_bad_record']} of the current version is malformed"
            result.status, result.error = "failed", f"{label}: {why}"
        else:
            result.label = found["file_name"]
            rows = records.where(F.col("file_id") == found["file_id"]).select(*STAGING_COLUMNS)
            result.batch_rows = replace_into(spark, config, conform(rows, config.width), run_id=result.run_id)
    except Exception as exc:
        fail(spark, config, result, exc)
    record_run(spark, config, result)
    return result


def rebuild_from_lake(spark: SparkSession, config: LoaderConfig, lake_files: DataFrame) -> DataFrame:
    """Create the target from retained lake objects alone, as loading them one by one would have left it.

    Each object version stands for a past load; versions apply in order of their
    writing. A load replaces the rows of its block timestamps, so of each timestamp
    the last version that holds it gives all its rows, and rows without a timestamp
    stay from every version. That is one aggregation over all versions instead of
    one load for each. Versions with a malformed record or a value that does not fit
    are left out. Returns every version with whether it was applied and, if not, why;
    the same list lies under the loader's root as ``rebuilt``.

    The target must not exist yet. It appears whole, when everything is written.
    """
    st, run_id = Storage(spark), new_run_id("rebuild")
    if config.base or st.exists(config.target_path):
        raise FileExistsError(f"{config.target_path} exists; rebuild into a new table")
    records = parsed_once(spark, config, lake_files, run_id)
    problem = F.when(~F.col("good"), F.lit("malformed record")).otherwise(misfit(config.width))
    checks = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"), F.min(problem).alias("error"))
    versions = lake_files.select("file_id", "file_name", "written_at").join(checks, "file_id", "left")
    report = f"{config.root}/rebuilt/{run_id}"
    versions.select("file_id", "file_name", "written_at", F.col("error").isNull().alias("applied"),
                    F.coalesce("records", F.lit(0)).alias("records"), "error").write.parquet(report)
    versions = spark.read.parquet(report)
    applied = versions.where("applied").select("file_id", F.struct("written_at", "file_id").alias("version"))
    rows = records.join(applied, "file_id")
    last = rows.where("block_timestamp IS NOT NULL").groupBy("block_timestamp").agg(F.max("version").alias("version"))
    kept = rows.join(last, ["block_timestamp", "version"], "left_semi")
    undated = rows.where("block_timestamp IS NULL")
    create_target(spark, config, conform(kept.unionByName(undated).select(*STAGING_COLUMNS), config.width), run_id)
    return versions


def failed(kind: str, label: str, error: str) -> RunResult:
    return RunResult(new_run_id(label), kind, label, status="failed", error=error)



def run_jdbc(spark: SparkSession, config: LoaderConfig, target, extract: DataFrame, label: str,
             result: RunResult) -> RunResult:
    """As :func:`load_extract`, with a relational table as the target (see ``sources.jdbc``)."""
    try:
        ensure_jdbc_target(spark, target)
        write_staging(extract, config.staging_path)
        export_csv(read_staging(spark, config.staging_path), config.lake, label)
        checked = f"{config.pending_path}/{result.run_id}"
        try:
            # Materialise the conformed batch so checks raise before the database is touched.
            conform(load_csv(spark, config.lake, label), config.width) \
                .write.mode("overwrite").parquet(checked)
            batch = spark.read.schema(TARGET).parquet(checked)
            result.batch_rows = replace_jdbc(spark, batch, target, run_id=result.run_id)
        finally:
            Storage(spark).delete_own(checked)
    except Exception as exc:
        fail(spark, config, result, exc)
    record_run(spark, config, result)
    return result


def run_daily_jdbc(spark: SparkSession, config: LoaderConfig, target, transfers: DataFrame,
                   tokens: DataFrame, ds, limit: int | None = None) -> RunResult:
    day = as_date(ds)
    label = day.isoformat()
    result = RunResult(new_run_id(label), "daily_jdbc", label, ds=day, query_limit=limit)
    return run_jdbc(spark, config, target, extract_day(transfers, tokens, day, limit), label, result)


def run_backfill_jdbc(spark: SparkSession, config: LoaderConfig, target, transfers: DataFrame,
                      tokens: DataFrame, start=DEFAULT_START, end=None,
                      limit: int | None = None) -> RunResult:
    s, e = as_date(start), as_date(end or dt.datetime.now(dt.timezone.utc))
    result = RunResult(new_run_id(BACKFILL_LABEL), "backfill_jdbc", BACKFILL_LABEL, ds=e,
                       start_date=s, query_limit=limit)
    return run_jdbc(spark, config, target, extract_range(transfers, tokens, s, e, limit),
                    BACKFILL_LABEL, result)
