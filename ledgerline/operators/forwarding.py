"""Wallets that pass everything on, as exchange deposit addresses do, and where the tokens gather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.holdings import ZERO_ADDRESS, counted_transfers
from ledgerline.session import new_workspace


def forwarders(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """wallet and forwards_to: wallets that received something and sent only to one address.

    Transfers of 0, to oneself, or with a missing or zero address do not count.
    """
    moves = counted_transfers(transfers, tokens).where(
        F.col("value").rlike("[1-9]") & (F.col("from_address") != F.col("to_address"))
        & (F.col("from_address") != ZERO_ADDRESS) & (F.col("to_address") != ZERO_ADDRESS))
    sent = moves.groupBy(F.col("from_address").alias("wallet")).agg(F.min("to_address").alias("forwards_to"), F.max("to_address").alias("last"))
    received = moves.select(F.col("to_address").alias("wallet")).distinct()
    return sent.where("forwards_to = last").select("wallet", "forwards_to").join(received, "wallet", "left_semi")


def _followed(links: DataFrame, work: str) -> tuple[DataFrame, int]:
    """Follow all links to their ends, twice as far each time; returns the rows and how many never end.

    Rows hold wallet, at (the end, or a place on a circle), steps to there, ``least``, the
    smallest wallet passed, and ``open``, whether the path runs into a circle. Each round
    is written, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    ends = links.select(F.col("wallet").alias("at"), F.lit(True).alias("goes_on"))
    rows = links.select("wallet", F.col("forwards_to").alias("at"), F.lit(1).cast("long").alias("steps"), F.col("wallet").alias("least"))
    rows = rows.join(ends, "at", "left").select("wallet", "at", "steps", "least", F.coalesce("goes_on", F.lit(False)).alias("open"))
    reach, before = 1, -1
    while True:
        rows.write.parquet(f"{work}/{reach}")
        rows = spark.read.parquet(f"{work}/{reach}")
        unfinished = rows.where("open").count()
        # A path that ends has wallets at every distance from its end. So if a round finishes
        # none, only circles are left; they are known once the reach covers all their wallets.
        if not unfinished or (unfinished == before and reach >= unfinished):
            return rows, unfinished
        reach, before = 2 * reach, unfinished
        further = rows.select(F.col("wallet").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"),
                              F.col("least").alias("other"), F.col("open").alias("still"))
        moved = rows.where("open").join(further, "at").select(
            "wallet", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.least("least", "other").alias("least"), F.col("still").alias("open"))
        rows = rows.where("NOT open").unionByName(moved)


def collectors(links: DataFrame) -> DataFrame:
    """For each link (wallet, forwards_to): the first wallet on its path that does not forward, and the steps to it.

    If the path runs into a circle, that is the circle's smallest address, 0 steps from
    itself. The number of rounds grows with the logarithm of the longest path.
    """
    spark, work = links.sparkSession, new_workspace(links.sparkSession, "forwarding")
    links.write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links")
    rows, circular = _followed(links, f"{work}/all")
    heads = rows.select("wallet").where("false")
    if circular:
        # Seen from a place on a circle, the smallest wallet passed is the circle's.
        on_circle = rows.where("open").select("at").distinct().withColumnRenamed("at", "wallet")
        heads = rows.join(on_circle, "wallet", "left_semi").select(F.col("least").alias("wallet")).distinct()
        rows, _ = _followed(links.join(heads, "wallet", "left_anti"), f"{work}/cut")
    found = rows.select("wallet", F.col("at").alias("collector"), F.col("steps").cast("int").alias("steps"))
    found = found.unionByName(heads.select("wallet", F.col("wallet").alias("collector"), F.lit(0).alias("steps")))
    return links.join(found, "wallet").select("wallet", "forwards_to", "collector", "steps")
