"""The staging table: each run's extract, replacing the previous run's."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import STAGING, STAGING_COLUMNS


def write_staging(df: DataFrame, path: str) -> int:
    """Truncate-and-write: the staging table holds only the last extract.

    Returns the number of rows written, observed during the write itself.
    """
    seen = Observation(f"staging_{uuid.uuid4().hex[:8]}")
    (df.select(*STAGING_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
       .write.mode("overwrite").parquet(path))
    return int(seen.get["rows"])


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGING).parquet(path)
