"""Amounts by token, wallet and day over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import forwarding, holdings
from ledgerline.plans import common
from ledgerline.session import configure


def token_holder_balances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each wallet received, sent and holds of each token, over all valid transfers."""
    configure(spark)
    return holdings.holder_balances(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir))


def token_volume_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The amount that moved of each token on each day."""
    configure(spark)
    return holdings.volume_by_day(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir))


def token_holders_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many wallets hold each token at the end of each day, and how many came and went."""
    configure(spark)
    return holdings.holders_by_day(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir))


def deposit_wallets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Wallets that pass everything on to one address, under the wallet where the tokens gather."""
    configure(spark)
    return forwarding.collectors(forwarding.forwarders(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir)))
