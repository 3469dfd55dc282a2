"""The streaming load on landing files built by the test (made-up addresses and hashes)."""

from __future__ import annotations

import datetime as dt
from ledgerline.session import new_workspace
from ledgerline.sources.target import  read_target

UTC = dt.timezone.utc
TOKEN = "0x" + "a" * 40


def landing_row(landed, at, log, block):
    return (landed, TOKEN, "0x" + "b" * 40, "0x" + "c" * 40, str(log), "0x%064x" % (block * 10 + log),
            log, at, block, "0x%064x" % block)


def test_feed_quarantine_does_not_depend_on_landing_grouping(spark, sf001):
    from pyspark.sql import functions as F
    from ledgerline.operators.audit import quarantined
    from ledgerline.plans import common
    from ledgerline.streaming.quarantine import run_feed_quarantine
    from tests.conftest import spark_bag
    root = new_workspace(spark, "test-feed-quarantine")
    feed, tokens = common.feed(spark, sf001), common.tokens(spark, sf001)
    cut = feed.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    landing = f"{root}/landing"
    feed.where(F.col("landed_at") < cut).coalesce(1).write.mode("append").parquet(landing)
    feed.where(F.col("landed_at") >= cut).coalesce(1).write.mode("append").parquet(landing)
    sink = f"{root}/quarantine"
    run_feed_quarantine(spark, landing, tokens, sink, f"{root}/checkpoint", max_files_per_trigger=1)
    schema = quarantined(feed, tokens).schema
    assert spark_bag(spark.read.schema(schema).parquet(sink)) == spark_bag(quarantined(feed, tokens))
