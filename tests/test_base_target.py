"""Loads into a target that serves untouched days from an existing table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.plans import common, load_queries, loads, runs
from ledgerline.session import new_workspace
from ledgerline.sources import target
from ledgerline.sources.fs import Storage
from ledgerline.sources.target import LoaderConfig, add_rows, ensure_target, read_days, read_target, replace_into
from tests.conftest import spark_bag

UTC = dt.timezone.utc


def at(day, hour=10):
    return dt.datetime(2024, 4, day, hour, tzinfo=UTC)


def target_rows(spark, items):
    """Made-up target rows: only the timestamp and the amount vary."""
    return spark.createDataFrame([("0xa", "S", "N", "18", "1", "0xb", "0xc", value, b"h", 1, when, 7, "0xbh") for when, value in items],
                                 schemas.TARGET)


def files(folder):
    found = {}
    for top, _, names in os.walk(folder.removeprefix("file:")):
        found |= {os.path.join(top, n): os.stat(os.path.join(top, n)).st_mtime_ns for n in names if n.startswith("part-")}
    return found


@pytest.fixture
def config(spark):
    root = new_workspace(spark, "test-base")
    target_rows(spark, [(at(1), "a"), (at(1), "a"), (at(2), "b"), (at(2, 11), "c"), (None, "undated")]).write.parquet(f"{root}/old")
    return LoaderConfig(root=root, base=f"{root}/old")


def amounts(rows):
    return sorted(r.value for r in rows.collect())


def test_a_daily_load_writes_only_its_own_day(spark, sf001):
    config = common.loader_over_history(spark, sf001, "test-own-day")
    assert loads.run_daily(spark, config, common.transfers(spark, sf001), common.tokens(spark, sf001), "2024-04-08").batch_rows
    assert [f.rsplit("/", 1)[-1] for f in Storage(spark).list_dirs(config.target_path)] == ["block_date=2024-04-08"]


def test_an_existing_target_is_left_alone(spark, sf001):
    config = common.loader_over_history(spark, sf001, "test-ensure")
    assert not ensure_target(spark, config)
    assert not Storage(spark).exists(config.root)
    assert spark_bag(load_queries.ensure_target(spark, sf001)) == spark_bag(common.history(spark, sf001))


def test_days_move_out_of_the_base_one_by_one(spark, config):
    old = files(config.base)
    add_rows(spark, config, target_rows(spark, [(at(2), "added"), (at(3), "new day"), (None, "no day")]))
    assert amounts(read_target(spark, config)) == sorted(["a", "a", "b", "c", "undated", "added", "new day", "no day"])
    assert amounts(read_days(spark, config, [dt.date(2024, 4, 2)])) == ["added", "b", "c"]
    replace_into(spark, config, target_rows(spark, [(at(2), "replaced")]))
    assert amounts(read_target(spark, config)) == sorted(["a", "a", "c", "undated", "replaced", "new day", "no day"])
    replace_into(spark, config, target_rows(spark, [(None, "later")]))
    add_rows(spark, config, target_rows(spark, [(at(2), "again")]))
    assert amounts(read_target(spark, config)) == sorted(["a", "a", "c", "undated", "replaced", "new day", "no day", "later", "again"])
    assert files(config.base) == old


def test_only_new_timestamps_are_added_and_files_stay(spark, config):
    batch = target_rows(spark, [(at(1), "held already"), (at(1, 12), "new"), (at(1, 12), "new"), (at(5), "new day")])
    assert add_rows(spark, config, batch, new_only=True) == 3
    before, rows = files(config.root), amounts(read_target(spark, config))
    assert rows == sorted(["a", "a", "b", "c", "undated", "new", "new", "new day"])
    assert add_rows(spark, config, batch, new_only=True) == 0
    assert files(config.root).items() >= before.items()
    assert amounts(read_target(spark, config)) == rows


def test_an_append_stopped_between_files_is_completed_by_the_next_write(spark, config, monkeypatch):
    batch = target_rows(spark, [(at(d), "new") for d in (6, 7, 8)])
    moved, rename = [], Storage.rename

    def stop_after_one(self, *paths):
        if moved:
            raise OSError("no storage")
        moved.append(rename(self, *paths))

    with monkeypatch.context() as patch:
        patch.setattr(Storage, "rename", stop_after_one)
        with pytest.raises(OSError):
            add_rows(spark, config, batch, new_only=True)
    assert amounts(read_target(spark, config)).count("new") == 1
    assert add_rows(spark, config, batch, new_only=True) == 0
    assert amounts(read_target(spark, config)).count("new") == 3


def test_a_value_that_does_not_fit_stops_only_its_own_day(spark, sf001):
    config = common.loader_over_history(spark, sf001, "test-days", width=50)
    transfers, tokens = common.transfers(spark, sf001), common.tokens(spark, sf001)
    days = ["2024-04-08", "2024-04-09", "1999-01-01"]
    long = transfers.withColumn("value", F.when(F.to_date("block_timestamp") == "2024-04-09", F.lit("9" * 51)).otherwise(F.col("value")))
    results = loads.run_days(spark, config, long, tokens, days)
    assert [(r.label, r.ok) for r in results] == [("2024-04-08", True), ("2024-04-09", False), ("1999-01-01", True)]
    assert "too long for column" in results[1].error and results[2].batch_rows == 0
    loads.settled(*results)
    alone = common.loader_over_history(spark, sf001, "test-days-alone")
    assert loads.run_daily(spark, alone, long, tokens, days[0]).batch_rows == results[0].batch_rows
    once = spark_bag(read_target(spark, config))
    assert once == spark_bag(read_target(spark, alone))
    loads.run_days(spark, config, long, tokens, days)
    assert spark_bag(read_target(spark, config)) == once
    assert {r.label: r.status for r in loads.read_run_log(spark, config).collect()} == \
        {"2024-04-08": "succeeded", "2024-04-09": "failed", "1999-01-01": "succeeded"}


def test_days_stopped_during_their_swap_are_pending_until_finished(spark, sf001, monkeypatch):
    config = common.loader_over_history(spark, sf001, "test-days-stopped")
    sources = common.transfers(spark, sf001), common.tokens(spark, sf001)
    with monkeypatch.context() as patch:
        patch.setattr(target, "_swap_in", lambda *a: (_ for _ in ()).throw(OSError("no storage")))
        stopped = loads.run_days(spark, config, *sources, ["2024-04-07", "2024-04-08"])
    assert [r.status for r in stopped] == ["pending", "pending"]
    target.finish_pending(spark, config)
    assert {r.status for r in loads.read_run_log(spark, config).collect()} == {"succeeded"}


def test_repaired_days_have_amounts_again_and_a_second_repair_changes_nothing(spark, sf001):
    config = common.loader_over_history(spark, sf001, "test-repair", width=100)
    sources = common.transfers(spark, sf001), common.tokens(spark, sf001)
    broken = lambda: read_target(spark, config).where("value = 'value'").count()
    before = broken()
    assert all(r.ok for r in loads.repair_amounts(spark, config, *sources))
    once = spark_bag(read_target(spark, config))
    assert broken() < before
    loads.repair_amounts(spark, config, *sources)
    assert spark_bag(read_target(spark, config)) == once


def test_a_broken_export_stops_a_replay(spark, sf001, monkeypatch):
    for name in ("export_csv", "export_days"):
        monkeypatch.setattr(loads, name, lambda *a: (_ for _ in ()).throw(OSError("no storage")))
    with pytest.raises(OSError):
        load_queries.run_replay(spark, sf001)


def test_neighbouring_daily_requests_load_as_one_by_one(spark, sf001):
    sources = common.transfers(spark, sf001), common.tokens(spark, sf001)
    requests = [(1, "daily", dt.date(2024, 4, 9), None), (2, "daily", dt.date(2024, 4, 8), None), (3, "daily", dt.date(2024, 4, 8), 5),
                (4, "daily", dt.date(2024, 4, 8), None), (5, "daily", dt.date(2024, 4, 8), None), (6, "odd", dt.date(2024, 4, 8), None)]
    table = spark.createDataFrame([(i, kind, day, None, limit, 1, at(20, i)) for i, kind, day, limit in requests], schemas.LOAD_RUNS)
    together = common.loader_over_history(spark, sf001, "test-together")
    results = runs.replay(spark, together, table, *sources)
    assert [(r.request_id, r.ok) for r in results] == [(i, i < 6) for i in range(1, 7)]
    single = common.loader_over_history(spark, sf001, "test-single")
    for _, kind, day, limit in requests[:5]:
        loads.run_daily(spark, single, *sources, day, limit)
    assert spark_bag(read_target(spark, together)) == spark_bag(read_target(spark, single))
