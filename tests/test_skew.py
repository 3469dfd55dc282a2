"""Hot keys: one token carries a third of the rows (made-up addresses and hashes)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators.audit import funnel_by_day
from ledgerline.operators.extract import deduplicate_in_order, enrich
from ledgerline.plans.extract import extract_all, extract_range
from ledgerline.plans.loads import conform
from ledgerline.session import configure, new_workspace
from ledgerline.sources.fs import Storage
from ledgerline.sources.target import LoaderConfig, adopt_rows, ensure_target, read_target, stage_replace, swap_in

UTC = dt.timezone.utc
HOT = "0x" + "f" * 40


@pytest.fixture()
def small_thresholds(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def skewed(spark, n=6000):
    base = dt.datetime(2024, 4, 15, tzinfo=UTC)
    rows = []
    for i in range(n):
        token = HOT if i % 3 == 0 else "0x%040x" % (i % 500)
        rows.append((token, "0x" + "b" * 40, "0x" + "c" * 40, str(i), "0x%064x" % i, 1 + i % 4,
                     base + dt.timedelta(seconds=12 * (i // 4)), 100 + i // 4, "0x%064x" % (i // 4)))
    transfers = spark.createDataFrame(rows, schemas.TRANSFERS)
    tokens = spark.createDataFrame(
        [(HOT, "HOT", "Hot", "18", "1")] + [("0x%040x" % j, f"T{j}", f"Token {j}", "18", "1")
                                              for j in range(500)],
        "address string, symbol string, name string, decimals string, total_supply string")
    return transfers, tokens


def test_hot_token_join_splits_the_skewed_partition(spark, small_thresholds):
    transfers, tokens = skewed(spark)
    # Materialise the inputs as files so the planner sees real scan sizes.
    folder = new_workspace(spark, "test-skew")
    transfers.repartition(8).write.parquet(f"{folder}/t")
    tokens.write.parquet(f"{folder}/k")
    t = spark.read.schema(schemas.TRANSFERS).parquet(f"{folder}/t")
    k = spark.read.parquet(f"{folder}/k")
    df = extract_range(t, k, "2024-04-15", "2024-04-16")
    assert len(df.collect()) == 6000
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true)" in plan


def test_hot_day_is_written_by_several_tasks(spark, small_thresholds):
    transfers, tokens = skewed(spark)
    rows = extract_range(transfers, tokens, "2024-04-15", "2024-04-16") \
        .select(*[F.col(c) for c in schemas.STAGING_COLUMNS])
    from ledgerline.plans.loads import conform
    config = LoaderConfig(root=new_workspace(spark, "test-hot-day"))
    adopt_rows(spark, config, conform(rows, 50))
    day_dir = f"{config.target_path}/block_date=2024-04-15"
    files = [f for f in os.listdir(day_dir.replace("file:", "")) if f.endswith(".parquet")]
    assert len(files) > 1


def test_hot_token_join_is_split_among_few_partitions_too(spark, small_thresholds):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.unset("spark.sql.adaptive.skewJoin.skewedPartitionFactor")
    configure(spark)
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1KB")
    transfers, tokens = skewed(spark)
    folder = new_workspace(spark, "test-few-partitions")
    transfers.repartition(8).write.parquet(f"{folder}/t")
    tokens.write.parquet(f"{folder}/k")
    df = enrich(spark.read.schema(schemas.TRANSFERS).parquet(f"{folder}/t"), spark.read.parquet(f"{folder}/k"))
    assert len(df.collect()) == 6000
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "SortMergeJoin(skew=true)" in plan


def test_funnel_does_not_gather_whole_joined_rows(spark):
    transfers, tokens = skewed(spark, 60)
    funnel = funnel_by_day(transfers, enrich(transfers, tokens), extract_all(transfers, tokens))
    assert [tuple(r)[1:] for r in funnel.collect()] == [(60, 60, 60, 60)]
    plan = funnel._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "symbol" in line and "block_hash" in line]


def test_new_days_move_into_the_target_as_they_were_staged(spark):
    transfers, tokens = skewed(spark, 60)
    config = LoaderConfig(root=new_workspace(spark, "test-move"))
    ensure_target(spark, config)
    stage, _ = stage_replace(spark, config, conform(extract_all(transfers, tokens), 50))
    files = lambda folder: {f for f in os.listdir(f"{folder}/block_date=2024-04-15".replace("file:", "")) if f.endswith(".parquet")}
    staged = files(f"{stage}/data")
    swap_in(spark, config, stage)
    assert files(config.target_path) == staged and read_target(spark, config).count() == 60


def exchanges(df) -> list[str]:
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if " Exchange " in line]


def test_transfers_are_deduplicated_and_ordered_in_one_shuffle(spark):
    transfers, _ = skewed(spark, 60)
    rows = deduplicate_in_order(transfers.unionByName(transfers))
    assert len(exchanges(rows)) == 1 and sorted(rows.collect()) == sorted(transfers.collect())


def test_a_batch_is_staged_once_and_moved_beside_the_rows_that_stay(spark):
    transfers, tokens = skewed(spark, 60)
    config = LoaderConfig(root=new_workspace(spark, "test-staged-once"))
    ensure_target(spark, config)
    batch = conform(extract_all(transfers, tokens), 50)
    first = F.col("block_timestamp") == F.lit(dt.datetime(2024, 4, 15, tzinfo=UTC))
    swap_in(spark, config, stage_replace(spark, config, batch)[0])
    stage, rows = stage_replace(spark, config, batch.where(first))
    assert rows == 4 and not Storage(spark).find(f"{stage}/batch/*/part-*")
    swap_in(spark, config, stage)
    assert sorted(read_target(spark, config).collect()) == sorted(batch.collect())


def test_a_task_reads_no_more_of_a_join_as_tables_grow(spark):
    configure(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert all(", 480)" in line for line in exchanges(enrich(*skewed(spark, 60))))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
