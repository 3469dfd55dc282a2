"""Refreshing the token details of stored transfers. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import schemas
from ledgerline.plans.refresh import refresh_tokens
from ledgerline.session import new_workspace
from ledgerline.sources.fs import Storage
from ledgerline.sources.target import LoaderConfig, add_rows, read_target
from tests.conftest import spark_bag

TOKENS = "address string, symbol string, name string, decimals string, total_supply string"


def stored(spark, rows):
    """Target rows of (token, name, day of April 2024)."""
    when = lambda day: day and dt.datetime(2024, 4, day, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(token, "S", name, "18", "1", "0xb", "0xc", "5", b"h", 1, when(day), 7, "0xbh") for token, name, day in rows], schemas.TARGET)


@pytest.fixture
def config(spark):
    root = new_workspace(spark, "test-refresh")
    rows = [("0xold", "Old", 1), ("0xold", "Old", 1), ("0xsame", "Same", 2), ("0xtwo", "Mine", 2), ("0xgone", "Gone", 3), (None, "None", 3), ("0xold", "Old", None), ("0xnull", "Some", 4)]
    stored(spark, rows).write.parquet(f"{root}/old")
    return LoaderConfig(root=root, base=f"{root}/old", width=10)


def tokens(spark, *more):
    same = [(address, "S", name, "18", "1") for address, name in [("0xsame", "Same"), ("0xtwo", "One"), ("0xtwo", "Two"), (None, "None"), ("0xunused", "x" * 99), *more]]
    return spark.createDataFrame([*same, *same[:1], ("0xnull", "S", None, "18", "1")], TOKENS)


def names(spark, config):
    return sorted((r.token_address or "", r["name"] or "", r.block_timestamp.day if r.block_timestamp else 0) for r in read_target(spark, config).collect())


def test_only_days_with_a_changed_row_are_written(spark, config):
    add_rows(spark, config, stored(spark, [("0xold", "Old", 4)]))
    new = tokens(spark, ("0xold", "New" + " " * 20))
    assert {d and d.day for d in refresh_tokens(spark, config, new)} == {1, 4, None}
    fresh = "New" + " " * 7
    assert names(spark, config) == sorted([("0xold", fresh, 1), ("0xold", fresh, 1), ("0xold", fresh, 4), ("0xold", fresh, 0), ("0xsame", "Same", 2),
                                           ("0xtwo", "Mine", 2), ("0xgone", "Gone", 3), ("", "None", 3), ("0xnull", "", 4)])
    assert len(Storage(spark).list_dirs(config.target_path)) == 3
    assert refresh_tokens(spark, config, new) == []


def test_a_value_that_does_not_fit_changes_nothing(spark, config):
    before = spark_bag(read_target(spark, config))
    with pytest.raises(Exception, match="value too long for column name"):
        refresh_tokens(spark, config, tokens(spark, ("0xold", "A name that is too long")))
    assert spark_bag(read_target(spark, config)) == before
