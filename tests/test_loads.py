"""Persisted loads into the partitioned target, against brute-force models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import common, load_queries, runs
from ledgerline.plans.loads import append_day, read_run_log, run_backfill, run_daily
from ledgerline.sources.fs import Storage
from ledgerline.sources.target import LoaderConfig, ensure_target, read_target
from ledgerline.session import new_workspace
from tests.conftest import bag, duck, norm, spark_bag


def fresh(spark, folder, width=50):
    return common.loader_over_history(spark, folder, "test-load", width)


def sources(spark, folder):
    return common.transfers(spark, folder), common.tokens(spark, folder)


def test_daily_load_twice_equals_once_and_leaves_other_days(spark, sf001):
    config = fresh(spark, sf001)
    t, k = sources(spark, sf001)
    other = "block_timestamp IS NULL OR to_date(block_timestamp) != '2024-04-08'"
    before_other = spark_bag(read_target(spark, config).where(other))
    assert run_daily(spark, config, t, k, "2024-04-08").ok
    once = spark_bag(read_target(spark, config))
    assert run_daily(spark, config, t, k, "2024-04-08").ok
    assert spark_bag(read_target(spark, config)) == once
    assert spark_bag(read_target(spark, config).where(other)) == before_other
    assert Storage(spark).list_dirs(config.pending_path) == []


def test_failed_conform_leaves_target_and_no_stage(spark, sf001):
    config = fresh(spark, sf001, width=10)
    t, k = sources(spark, sf001)
    before = spark_bag(read_target(spark, config))
    result = run_daily(spark, config, t, k, "2024-04-08")
    assert not result.ok and "too long" in result.error
    assert spark_bag(read_target(spark, config)) == before
    assert Storage(spark).list_dirs(config.pending_path) == []
    log = read_run_log(spark, config).collect()
    assert [r["status"] for r in log] == ["failed"]


def test_backfill_equals_its_daily_loads(spark, sf001):
    t, k = sources(spark, sf001)
    days = ["2024-04-0%d" % d for d in range(1, 6)]
    bulk = fresh(spark, sf001, width=100)
    assert run_backfill(spark, bulk, t, k, days[0], days[-1]).ok
    daily = fresh(spark, sf001, width=100)
    for d in days:
        assert run_daily(spark, daily, t, k, d).ok
    assert spark_bag(read_target(spark, bulk)) == spark_bag(read_target(spark, daily))


def test_daily_after_backfill_through_that_day_changes_nothing(spark, sf001):
    t, k = sources(spark, sf001)
    config = fresh(spark, sf001, width=100)
    assert run_backfill(spark, config, t, k, "2024-04-01", "2024-04-05").ok
    after_backfill = spark_bag(read_target(spark, config))
    assert run_daily(spark, config, t, k, "2024-04-05").ok
    assert spark_bag(read_target(spark, config)) == after_backfill


def test_append_twice_adds_the_batch_twice(spark, sf001):
    t, k = sources(spark, sf001)
    config = fresh(spark, sf001)
    base = read_target(spark, config).count()
    first = append_day(spark, config, t, k, "2024-04-08")
    append_day(spark, config, t, k, "2024-04-08")
    assert read_target(spark, config).count() == base + 2 * first.batch_rows


def test_ensure_target_creates_empty_then_keeps(spark):
    config = LoaderConfig(root=new_workspace(spark, "test-ensure"))
    assert ensure_target(spark, config) is True
    df = read_target(spark, config)
    assert df.count() == 0
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string"] * 8 + ["binary", "int", "timestamp", "int", "string"]
    assert ensure_target(spark, config) is False


def spark_bag_like(rows):
    return bag(rows)


def test_reload_of_missing_object_keeps_target(spark, sf01):
    got = spark_bag(load_queries.reload_from_lake(spark, sf01, file_name="no_such_object.csv"))
    assert got == spark_bag(common.history(spark, sf01))


def test_reload_of_current_version_replaces_its_timestamps(spark, data_dir):
    from tests.test_lake import brute_audit, brute_split, typed
    import pyarrow.parquet as pq
    folder = os.path.join(data_dir, "sf0.1")
    files = pq.read_table(os.path.join(folder, "lake_files.parquet")).to_pylist()
    audit, _ = brute_audit(folder)
    latest = {}
    for f in files:
        key = (f["written_at"], f["file_id"])
        if f["file_name"] not in latest or key > latest[f["file_name"]][0]:
            latest[f["file_name"]] = (key, f)
    good = [f for _, f in latest.values() if audit[f["file_id"]][1]]
    if not good:
        pytest.skip("no current lake object loads cleanly at this scale")
    chosen = good[0]
    records = [typed(fields) for fields, _ in brute_split(chosen["body"])]
    result = load_queries.reload_from_lake(spark, folder, file_name=chosen["file_name"], width=100)
    stamps = {norm(r[10]) for r in records if r[10] is not None}
    history = common.history(spark, folder).collect()
    kept = [h for h in history
            if h["block_timestamp"] is None or norm(h["block_timestamp"]) not in stamps]
    assert result.count() == len(kept) + len(records)


def test_missed_days_are_the_uncovered_dates(spark, sf01):
    got = sorted(r[0] for r in runs.missed_days(common.load_runs(spark, sf01)).collect())
    want = sorted(r[0] for r in duck(sf01).execute(load_queries.MISSED_DAYS_SQL).fetchall())
    assert got == want


def test_reload_of_missing_object_is_a_failed_run(spark, sf01):
    from ledgerline.plans.loads import reload_lake_object
    config = fresh(spark, sf01)
    result = reload_lake_object(spark, config, common.lake_files(spark, sf01), "no_such_object.csv")
    assert not result.ok and "no version" in result.error
    assert [r["status"] for r in read_run_log(spark, config).collect()] == ["failed"]


def test_target_is_queryable_by_name_after_a_load(spark, sf001):
    from ledgerline.sources.target import register_in_catalog
    config = LoaderConfig(root=new_workspace(spark, "test-catalog"), namespace="ledger_test")
    ensure_target(spark, config)
    t, k = sources(spark, sf001)
    run_daily(spark, config, t, k, "2024-04-08")
    name = register_in_catalog(spark, config)
    n = spark.sql(f"SELECT count(*) FROM {name} WHERE block_date = DATE'2024-04-08'").first()[0]
    assert n == read_target(spark, config).count() > 0
    run_daily(spark, config, t, k, "2024-04-09")
    register_in_catalog(spark, config)
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == read_target(spark, config).count()


def test_persisted_replace_keeps_null_timestamps_on_both_sides(spark):
    import datetime as dt
    from ledgerline import schemas
    from ledgerline.sources.target import adopt_rows, replace_into
    utc = dt.timezone.utc
    t10 = dt.datetime(2024, 4, 15, 10, tzinfo=utc)
    t11 = dt.datetime(2024, 4, 15, 11, tzinfo=utc)

    def rows(items):
        # Made-up target rows: only the timestamp and the amount vary.
        return spark.createDataFrame(
            [("0xa", "S", "N", "18", "1", "0xb", "0xc", v, b"h", i, at, 7, "0xbh")
             for i, (at, v) in enumerate(items)], schemas.TARGET)

    config = LoaderConfig(root=new_workspace(spark, "test-null-keys"))
    adopt_rows(spark, config, rows([(t10, "old"), (t11, "keep"), (None, "old-null")]))
    n = replace_into(spark, config, rows([(t10, "new"), (None, "new-null")]))
    assert n == 2
    got = sorted(r["value"] for r in read_target(spark, config).collect())
    assert got == ["keep", "new", "new-null", "old-null"]


def test_batch_of_unexpected_size_fails_before_the_target_changes(spark, sf001):
    from ledgerline.sources.target import BatchCountMismatch, replace_into
    config = fresh(spark, sf001)
    before = spark_bag(read_target(spark, config))
    batch = common.history(spark, sf001).limit(5)
    with pytest.raises(BatchCountMismatch):
        replace_into(spark, config, batch, expected_rows=6)
    assert spark_bag(read_target(spark, config)) == before
    assert Storage(spark).list_dirs(config.pending_path) == []


def test_parity_mode_daily_load_writes_the_literal_amount(spark, sf001):
    import datetime as dt
    config = fresh(spark, sf001)
    t, k = sources(spark, sf001)
    result = run_daily(spark, config, t, k, "2024-04-08", literal_value=True)
    assert result.ok and result.batch_rows > 0
    day = read_target(spark, config).where(
        (F.col("block_timestamp") >= dt.datetime(2024, 4, 8, tzinfo=dt.timezone.utc))
        & (F.col("block_timestamp") < dt.datetime(2024, 4, 9, tzinfo=dt.timezone.utc)))
    loaded = day.join(spark.read.parquet(config.staging_path).select("transaction_hash")
                      .withColumn("transaction_hash", F.encode("transaction_hash", "UTF-8")),
                      "transaction_hash", "left_semi")
    assert loaded.count() > 0 and {r["value"] for r in loaded.collect()} == {"value"}
