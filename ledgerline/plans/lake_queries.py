"""CSV lake jobs: export and read back, load and audit object bodies, current versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.dates import as_date
from ledgerline.plans import common
from ledgerline.plans.extract import extract_day
from ledgerline.plans.extract_queries import DAILY_EXTRACT_SQL
from ledgerline.session import configure
from ledgerline.sources.lake import (accepted_records, audit_bodies, current_versions, export_csv,
                                     load_csv, parse_bodies)
from ledgerline.sources.versions import StoredVersions

DEFAULT_DAY = "2024-04-15"

# The lake object read back equals the day's extract.
CSV_LAKE_EXPORT_SQL = DAILY_EXTRACT_SQL
LAKE_RETENTION_SQL = """
SELECT arg_max(file_id, (written_at, file_id)) AS file_id, file_name, max(written_at) AS written_at,
       arg_max(body, (written_at, file_id)) AS body
FROM lake_files GROUP BY file_name
"""
LAKE_CURRENT_FILES_SQL = """
SELECT file_name, arg_max(file_id, (written_at, file_id)) AS file_id, max(written_at) AS written_at
FROM lake_files GROUP BY file_name
"""


def csv_lake_export(spark: SparkSession, sf_dir: str, ds=DEFAULT_DAY) -> DataFrame:
    """Export one day's extract as lake object token_transfers_<ds>.csv and read it back."""
    configure(spark)
    config = common.scratch_loader(spark, "lake-export")
    day = as_date(ds)
    df = extract_day(common.transfers(spark, sf_dir), common.tokens(spark, sf_dir), day)
    export_csv(df, config.lake, day.isoformat())
    return load_csv(spark, config.lake, day.isoformat())


def csv_lake_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records of every lake object version that holds no malformed record.

    The bodies are split once into a records table in the job's workspace; the
    per-object verdict and the accepted records are both read from it.
    """
    configure(spark)
    config = common.scratch_loader(spark, "lake-load")
    path = f"{config.root}/lake_records"
    records = parse_bodies(common.lake_files(spark, sf_dir))
    records.write.mode("overwrite").parquet(path)
    return accepted_records(records=spark.read.schema(records.schema).parquet(path))


def lake_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per object version: whether it loads, its record count, its first bad record."""
    configure(spark)
    return audit_bodies(common.lake_files(spark, sf_dir))


def lake_current_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current version of each lake object name."""
    configure(spark)
    return current_versions(common.lake_files(spark, sf_dir))


def lake_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every object version, remove the superseded ones and return the lake that is left."""
    config = common.scratch_loader(spark, "lake-retention")
    stored = StoredVersions(spark, f"{config.lake}/versions")
    stored.store(common.lake_files(spark, sf_dir))
    stored.retain_current()
    return stored.read()
