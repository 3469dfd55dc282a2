"""Run series: replaying the loader's requested runs, finding and loading missed days.

The run requests are a small control table (one row per request); they are read
on the driver to sequence Spark jobs, while every job's data stays on the
executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.plans.extract import DEFAULT_START, extract_day, extract_range
from ledgerline.plans.loads import (RunResult, bootstrap, failed, record_run, run_backfill,
                                    run_daily, run_days)
from ledgerline.sources.target import LoaderConfig



def one_day():
    return F.expr("INTERVAL 1 DAY")


def ordered_requests(load_runs: DataFrame) -> list:
    return load_runs.orderBy(F.col("requested_at").asc_nulls_last(), F.col("run_id").asc()).collect()


@dataclass(frozen=True)
class RunParams:
    """Typed parameters of one requested run, with the loader's defaults.

    ``start_date`` defaults to 2023-04-01 and ``query_limit`` to no cap; the
    values are passed as literals into the plan, never pasted into SQL text.
    """

    kind: str
    ds: dt.date
    start_date: dt.date = as_date(DEFAULT_START)
    query_limit: int | None = None
    request_id: int | None = None

    @classmethod
    def from_request(cls, request) -> "RunParams":
        start = request["start_date"] or as_date(DEFAULT_START)
        return cls(request["run_kind"], as_date(request["ds"]), as_date(start),
                   request["query_limit"], request["run_id"])


def apply_request(spark: SparkSession, config: LoaderConfig, request, transfers: DataFrame,
                  tokens: DataFrame) -> list[RunResult]:
    p = request if isinstance(request, RunParams) else RunParams.from_request(request)
    if p.kind == "daily":
        return [run_daily(spark, config, transfers, tokens, p.ds, p.query_limit,
                          request_id=p.request_id)]
    if p.kind == "backfill":
        return [run_backfill(spark, config, transfers, tokens, p.start_date, p.ds, p.query_limit,
                             request_id=p.request_id)]
    if p.kind == "setup":
        return bootstrap(spark, config, transfers, tokens, p.start_date, p.ds, p.query_limit,
                         request_id=p.request_id)
    result = failed(str(p.kind), str(p.request_id), f"unknown run kind {p.kind!r}")
    result.request_id = p.request_id
    record_run(spark, config, result)
    return [result]


def replay(spark: SparkSession, config: LoaderConfig, load_runs: DataFrame, transfers: DataFrame,
           tokens: DataFrame) -> list[RunResult]:
    """Apply the requests in order of requested_at, then run_id; a failed run changes nothing.

    Uncapped daily runs that follow one another, each for another day, do not affect
    each other and are loaded in one job.
    """
    results: list[RunResult] = []
    together: dict[dt.date, int] = {}

    def load_together() -> None:
        results.extend(run_days(spark, config, transfers, tokens, together, dict(together)))
        together.clear()

    for request in ordered_requests(load_runs):
        p = RunParams.from_request(request)
        alone = p.kind != "daily" or p.query_limit is not None
        if alone or p.ds in together:
            load_together()
        if alone:
            results.extend(apply_request(spark, config, p, transfers, tokens))
        else:
            together[p.ds] = p.request_id
    load_together()
    return results


def covered_days(load_runs: DataFrame) -> DataFrame:
    """Days each request covers: its ds for a daily run, start to ds for the others."""
    start = F.coalesce(F.col("start_date"), F.lit(DEFAULT_START).cast("date"))
    span = (F.when(F.col("run_kind") == "daily", F.array(F.col("ds")))
            .when(start <= F.col("ds"), F.sequence(start, F.col("ds"), one_day()))
            .otherwise(F.array().cast("array<date>")))
    return load_runs.select(F.explode(span).alias("day")).distinct()


def missed_days(load_runs: DataFrame) -> DataFrame:
    """Dates between the earliest and latest ds that no request covers."""
    bounds = load_runs.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi"))
    every = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", one_day())).alias("missed_date"))
    covered = covered_days(load_runs).withColumnRenamed("day", "missed_date")
    return every.join(covered, "missed_date", "left_anti")


def catch_up(spark: SparkSession, config: LoaderConfig, load_runs: DataFrame, transfers: DataFrame,
             tokens: DataFrame) -> list[RunResult]:
    """Load every missed day as an uncapped daily run, all in one job."""
    return run_days(spark, config, transfers, tokens, [r["missed_date"] for r in missed_days(load_runs).collect()])


def last_staging(load_runs: DataFrame, transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """The extract the last request writes to staging (before it conforms anything)."""
    last = load_runs.orderBy(F.col("requested_at").desc_nulls_first(), F.col("run_id").desc()).first()
    if last is None:
        return extract_day(transfers, tokens, DEFAULT_START).limit(0)
    limit = last["query_limit"]
    if last["run_kind"] == "backfill":
        return extract_range(transfers, tokens, last["start_date"] or DEFAULT_START, last["ds"], limit)
    return extract_day(transfers, tokens, last["ds"], limit)
