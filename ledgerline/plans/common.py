"""Shared helpers of the query jobs: source readers by folder, and fresh loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import configure, new_workspace
from ledgerline.sources import tables
from ledgerline.sources.target import LoaderConfig


def transfers(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_transfers(spark, tables.table_path(folder, "token_transfers"))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_tokens(spark, tables.table_path(folder, "tokens"))


def tokens_full(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_tokens_full(spark, tables.table_path(folder, "tokens"))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_history(spark, tables.table_path(folder, "transfer_history"))


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_feed(spark, tables.table_path(folder, "transfer_feed"))


def lake_files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_lake_files(spark, tables.table_path(folder, "lake_files"))


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_load_runs(spark, tables.table_path(folder, "load_runs"))


def loader_over_history(spark: SparkSession, folder: str, purpose: str,
                        width: int = 50) -> LoaderConfig:
    """A new loader whose target starts as the rows of the folder's transfer_history.

    The history table is the target's base: it is neither copied nor changed, and a
    load writes only the days that it touches, in a fresh workspace.
    """
    configure(spark)
    return LoaderConfig(root=new_workspace(spark, purpose), width=width,
                        base=tables.table_path(folder, "transfer_history"))


def scratch_loader(spark: SparkSession, purpose: str, width: int = 50) -> LoaderConfig:
    configure(spark)
    return LoaderConfig(root=new_workspace(spark, purpose), width=width)
