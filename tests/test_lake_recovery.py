"""Loading retained lake objects again: the newest one, or all of them into a new target."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.plans import common, load_queries, loads
from ledgerline.session import new_workspace
from ledgerline.sources.target import LoaderConfig, read_target
from ledgerline.sources.versions import StoredVersions
from tests.conftest import spark_bag

UTC = dt.timezone.utc


def record(timestamp, amount, log_index=1, width=1):
    """A made-up record of a lake object."""
    return f"0xa,S,{'n' * width},18,1,0xb,0xc,{amount},0xh,{log_index},{timestamp},7,0xbh\n"


def lake(spark, bodies):
    """Versions in the order of their writing; two share a time and differ in their id."""
    times = [dt.datetime(2024, 5, 1, i // 2, tzinfo=UTC) for i in range(len(bodies))]
    rows = [(i, name, when, body) for i, ((name, body), when) in enumerate(zip(bodies, times, strict=True))]
    return spark.createDataFrame(rows[::-1], schemas.LAKE_FILES)


T1, T2, T3 = (f"2024-04-0{d} 10:00:00" for d in (1, 2, 3))
BODIES = [
    ("a.csv", record(T1, "old") + record(T1, "old") + record("", "undated")),
    ("b.csv", record(T1, "new") + record(T2, "kept") + record(T2, "kept")),
    ("a.csv", record(T2, "malformed") + "1,2\n"),
    ("c.csv", record(T2, "too wide", width=51)),
    ("c.csv", record(T2, "too large", log_index=2**31)),
    ("a.csv", record(T3, "third") + record("", "undated") + record("", "undated")),
    ("d.csv", ""),
]


def test_a_rebuild_equals_loading_one_version_after_the_other(spark):
    config = LoaderConfig(root=new_workspace(spark, "test-rebuild"))
    versions = loads.rebuild_from_lake(spark, config, lake(spark, BODIES)).orderBy("file_id").collect()
    assert [v.applied for v in versions] == [True, True, False, False, False, True, True]
    assert "malformed" in versions[2].error and "name" in versions[3].error and "log_index" in versions[4].error
    assert sorted(r.value for r in read_target(spark, config).collect()) == ["kept", "kept", "new", "third", "undated", "undated", "undated"]
    with pytest.raises(FileExistsError):
        loads.rebuild_from_lake(spark, config, lake(spark, BODIES))


def test_a_rebuild_of_the_lake_table_equals_its_replay(spark, sf01):
    files = common.lake_files(spark, sf01)
    replayed = common.scratch_loader(spark, "test-replayed")
    state = {}
    records = loads.parsed_once(spark, replayed, files, "all")
    records = records.withColumn("error", loads.misfit(50)).collect()
    by_version = {}
    for r in records:
        by_version.setdefault(r.file_id, []).append(r)
    for version in sorted(files.drop("body").collect(), key=lambda v: (v.written_at, v.file_id)):
        rows = by_version.get(version.file_id, [])
        if all(r.good and not r.error for r in rows):
            for when in {r.block_timestamp for r in rows} - {None}:
                state[when] = []
            for r in rows:
                state.setdefault(r.block_timestamp, []).append(r.eth_value)
    expected = sorted((str(when), str(v)) for when, values in state.items() for v in values)
    found = load_queries.rebuild_target_from_lake(spark, sf01)
    assert sorted((str(r.block_timestamp), str(r.value)) for r in found.collect()) == expected


def test_a_lake_without_objects_gives_an_empty_target(spark):
    config = LoaderConfig(root=new_workspace(spark, "test-rebuild-empty"))
    assert loads.rebuild_from_lake(spark, config, lake(spark, [])).count() == 0
    assert read_target(spark, config).count() == 0


def test_the_newest_sound_object_is_reloaded(spark, sf001):
    config = common.loader_over_history(spark, sf001, "test-reload")
    before = spark_bag(read_target(spark, config))
    result = loads.reload_lake_object(spark, config, lake(spark, BODIES[:3] + [("e.csv", record(T3, "x")), ("f.csv", "1,2\n")]))
    assert result.ok and result.label == "e.csv" and result.batch_rows == 1
    assert sum((spark_bag(read_target(spark, config)) - before).values()) == 1
    assert not loads.reload_lake_object(spark, config, lake(spark, BODIES), "missing.csv").ok
    assert spark_bag(load_queries.reload_from_lake(spark, sf001)) != spark_bag(common.history(spark, sf001))


def test_retention_keeps_current_versions_and_touches_no_other(spark):
    path = new_workspace(spark, "test-retention")
    files = lake(spark, BODIES)
    first, later = StoredVersions(spark, path), StoredVersions(spark, path)
    first.store(files.where("file_id < 2"))
    later.store(files.where("file_id >= 2"))
    # Current are b.csv (1), c.csv (4), a.csv (5) and d.csv (6).
    assert later.retain_current() == ([2, 3], [0])
    assert sorted(r.file_id for r in later.read().collect()) == [0, 1, 4, 5, 6]
    assert first.retain_current() == ([0], [])
    assert first.retain_current() == ([], [])
    kept = {r.file_id: r.body for r in first.read().collect()}
    assert kept == {i: BODIES[i][1] for i in (1, 4, 5, 6)}
    assert StoredVersions(spark, f"{path}/none").retain_current() == ([], [])
