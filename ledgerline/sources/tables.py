"""Readers of the source tables, each with its fixed schema (no inference).

A source is a path to a Parquet dataset, or a DataFrame that is passed through
after a check that it has the expected columns. Only the columns a step needs
are selected, so the scan reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schemas


def read_table(spark: SparkSession, source: str | DataFrame, schema: T.StructType,
               columns: list[str] | None = None) -> DataFrame:
    if isinstance(source, DataFrame):
        df = source
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"source lacks columns {missing}")
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        df = spark.read.schema(schema).parquet(source)
    return df.select(*columns) if columns else df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_transfers(spark, source, partition_column: str | None = None) -> DataFrame:
    """The nine transfer-log columns.

    A source stored in folders by UTC day (``<partition_column>=YYYY-MM-DD``) keeps
    that column too, so day windows prune whole folders, not only row groups.
    """
    if partition_column is None:
        return read_table(spark, source, schemas.TRANSFERS, schemas.TRANSFER_COLUMNS)
    schema = T.StructType(schemas.TRANSFERS.fields + [T.StructField(partition_column, T.DateType())])
    return read_table(spark, source, schema, schemas.TRANSFER_COLUMNS + [partition_column])


def read_tokens(spark, source) -> DataFrame:
    """The token dimension: the join key and the four attributes the extract carries."""
    return read_table(spark, source, schemas.TOKENS, ["address"] + schemas.TOKEN_ATTRIBUTES)


def read_tokens_full(spark, source) -> DataFrame:
    return read_table(spark, source, schemas.TOKENS)


def read_history(spark, source) -> DataFrame:
    """A target table in its 13 columns (e.g. the rows earlier loads left)."""
    return read_table(spark, source, schemas.TARGET)


def read_feed(spark, source) -> DataFrame:
    return read_table(spark, source, schemas.FEED)


def read_lake_files(spark, source) -> DataFrame:
    return read_table(spark, source, schemas.LAKE_FILES)


def read_load_runs(spark, source) -> DataFrame:
    return read_table(spark, source, schemas.LOAD_RUNS)
