"""Loads that stop half-way, odd lake records, and streams over folders of part files."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.csvtext import integer_or_flag, split_records
from ledgerline.plans import common, load_queries, loads
from ledgerline.schemas import STAGING, STAGING_COLUMNS
from ledgerline.session import new_workspace
from ledgerline.sources import target
from ledgerline.sources.lake import export_csv, load_csv
from ledgerline.streaming import queries as streaming


def test_a_missing_feed_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        streaming.feed_source(spark, new_workspace(spark, "test-nothing"))


def test_private_characters_survive_the_lake_and_a_line_end_is_no_digit(spark):
    lake = new_workspace(spark, "test-lake")
    row = {name: None for name in STAGING_COLUMNS} | {"name": "\ue000", "log_index": 1}
    staged = spark.createDataFrame([tuple(row[f.name] for f in STAGING.fields)], STAGING)
    export_csv(staged, lake, "x")
    assert load_csv(spark, lake, "x").first().name == "\ue000"
    text = spark.createDataFrame([("1\n",), ("1",)], "t string")
    fits = F.coalesce(integer_or_flag(F.col("t"))[1], F.lit(False))
    assert [r[0] for r in text.select(fits).collect()] == [False, True]


def test_splitting_a_body_without_commas_takes_linear_time():
    def seconds(lines):
        start = time.process_time()
        assert sum(1 for _ in split_records("a\n" * lines)) == lines
        return time.process_time() - start

    seconds(1000)
    assert seconds(160_000) < 8 * max(seconds(40_000), 0.01)


def test_a_failed_export_raises_and_a_stopped_swap_is_pending_until_finished(spark, sf001, monkeypatch):
    config = common.loader_over_history(spark, sf001, "test-stopped", 50)
    sources = common.transfers(spark, sf001), common.tokens(spark, sf001)
    with monkeypatch.context() as patch:
        patch.setattr(target, "_swap_in", lambda *a: (_ for _ in ()).throw(OSError("no storage")))
        stopped = loads.run_daily(spark, config, *sources, "2024-04-08")
    assert stopped.status == "pending"
    loads.run_daily(spark, config, *sources, "2024-04-09")
    log = {r.run_id: r.status for r in loads.read_run_log(spark, config).collect()}
    assert log[stopped.run_id] == "succeeded"
    monkeypatch.setattr(loads, "export_csv", lambda *a: (_ for _ in ()).throw(OSError("no storage")))
    with pytest.raises(OSError):
        load_queries.daily_load(spark, sf001)


def test_whole_days_keep_undated_target_rows(spark, sf001):
    config = common.loader_over_history(spark, sf001, "test-undated", 50)
    stored = target.read_target(spark, config)
    undated = stored.limit(1).withColumn("block_timestamp", F.lit(None).cast("timestamp"))
    target.append(spark, config, undated)
    before = target.read_target(spark, config).where("block_timestamp IS NULL").count()
    target.replace_into(spark, config, undated, whole_days=True)
    assert target.read_target(spark, config).where("block_timestamp IS NULL").count() == before + 1
