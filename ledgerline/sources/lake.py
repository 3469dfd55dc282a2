"""The CSV lake: export of staging rows, loading them back, and lake object bodies.

A lake object is named ``token_transfers_<label>.csv``; on shared storage it is a
folder of part files, written in parallel by the executors. Writing a label
replaces that label's earlier content and leaves other labels untouched.

Two readers share one record format (see :mod:`ledgerline.functions.csvtext`):

* :func:`load_csv` reads exported objects with Spark's CSV reader, in parallel,
  failing the job on the first malformed record.
* :func:`parse_bodies` splits object bodies held as text in a table (one row per
  object version) into records, and :func:`accepted_records` /
  :func:`audit_bodies` decide which objects load cleanly.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.csvtext import (RECORD_FIELDS, csv_record, ship_splitter, split_batches,
                                         typed_record_fields, typed_staging)
from ledgerline.schemas import STAGING_COLUMNS, STAGING_TEXT

OBJECT_PREFIX = "token_transfers_"
# Objects of a partitioned table that are exported at the same time.
EXPORTS_AT_ONCE = 8


def object_name(label: str) -> str:
    return f"{OBJECT_PREFIX}{label}.csv"


def object_path(lake: str, label: str) -> str:
    return f"{lake.rstrip('/')}/{object_name(label)}"


def export_csv(df: DataFrame, lake: str, label: str, max_records_per_file: int = 1_000_000) -> str:
    """Write staging rows as the lake object of ``label``, without a header.

    Each record is formatted by a JVM expression and written as a text line, so
    the quoting rules are exactly those of the lake format. The object's earlier
    content is replaced, also by an empty extract. Part files are capped in
    records so that readers can spread them over tasks.
    """
    path = object_path(lake, label)
    (df.select(csv_record().alias("value"))
       .write.mode("overwrite")
       .option("lineSep", "\n")
       .option("maxRecordsPerFile", max_records_per_file)
       .text(path))
    return path


def export_days(rows: DataFrame, lake: str, days: list, column: str) -> None:
    """Export a table stored in folders by day as one lake object for each of the days.

    Each object is its own small write, which reads only its day's folder; several
    run at once, so that the executors stay busy.
    """
    with ThreadPoolExecutor(EXPORTS_AT_ONCE) as pool:
        jobs = [pool.submit(inheritable_thread_target(rows.sparkSession)(export_csv),
                            rows.where(F.col(column) == F.lit(day)), lake, day.isoformat()) for day in days]
        for job in jobs:
            job.result()


def _csv_reader(spark: SparkSession, schema: T.StructType):
    # Stands for null in Spark's CSV reader, so that "" stays the empty string while an
    # empty unquoted field still reads as null. No text can equal a name drawn now.
    null_mark = f"null-{uuid.uuid4().hex}"
    return (spark.read.schema(schema)
            .option("header", False)
            .option("multiLine", True)
            # A fixed separator: left unset, the reader guesses it from the first
            # characters, and a quoted CR there would split records at CR.
            .option("lineSep", "\n")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", null_mark)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8"))


def read_csv_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Records of exported objects as 13 text columns; a malformed record fails the job."""
    return _csv_reader(spark, STAGING_TEXT).csv(paths)


def _typed(text: DataFrame) -> DataFrame:
    cols, ok = typed_staging()
    checked = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.lit("malformed record in lake object")))
    return text.where(checked).select(*cols)


def load_csv(spark: SparkSession, lake: str, labels: str | list[str]) -> DataFrame:
    """Typed staging rows of one or more lake objects, which must exist.

    Typing follows the lake format: integers are signed base-10 64-bit text and
    timestamps ``YYYY-MM-DD HH:MM:SS[.ffffff][ UTC]``; a record that breaks it
    fails the job, so nothing downstream sees a partial object.
    """
    labels = [labels] if isinstance(labels, str) else list(labels)
    return _typed(read_csv_text(spark, [object_path(lake, lb) for lb in labels]))


# ---------------------------------------------------------------- bodies in a table

def parse_bodies(lake_files: DataFrame) -> DataFrame:
    """Split each object body into numbered records of text fields.

    The split runs per Arrow batch in the tasks that scanned the rows; typing and
    checks happen afterwards in JVM expressions.
    """
    ship_splitter()
    raw = lake_files.select("file_id", "body").mapInPandas(split_batches, RECORD_FIELDS)
    cols, ok = typed_record_fields()
    return raw.select("file_id", "record_no", (ok & F.col("closed")).alias("good"), *cols)


def _body_status(records: DataFrame) -> DataFrame:
    return records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.when(~F.col("good"), F.col("record_no"))).alias("first_bad_record"))


def accepted_records(lake_files: DataFrame | None = None, records: DataFrame | None = None) -> DataFrame:
    """Records of every object version that holds no bad record, with file_id.

    ``records`` may be the already-parsed records (see :func:`parse_bodies`), for
    instance a table they were written to, so the bodies are split only once.
    """
    records = parse_bodies(lake_files) if records is None else records
    rejected = _body_status(records).where(F.col("first_bad_record").isNotNull()).select("file_id")
    return (records.join(rejected, "file_id", "left_anti")
            .select("file_id", *STAGING_COLUMNS))


def audit_bodies(lake_files: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Per object version: accepted, record count when accepted, first bad record.

    ``records`` may be the already-parsed records, as in :func:`accepted_records`.
    """
    status = _body_status(parse_bodies(lake_files) if records is None else records)
    files = lake_files.select("file_id", "file_name")
    j = files.join(status, "file_id", "left")
    accepted = F.col("first_bad_record").isNull()
    return j.select(
        "file_id", "file_name", accepted.alias("accepted"),
        F.when(accepted, F.coalesce(F.col("records"), F.lit(0))).cast("bigint").alias("records"),
        F.col("first_bad_record").cast("bigint").alias("first_bad_record"))


def current_versions(lake_files: DataFrame) -> DataFrame:
    """The latest version of each object name: latest written_at, then larger file_id.

    A single aggregation over (written_at, file_id) pairs, combined map-side.
    """
    latest = F.max(F.struct("written_at", "file_id")).alias("v")
    return (lake_files.groupBy("file_name").agg(latest)
            .select("file_name", F.col("v.file_id").alias("file_id"),
                    F.col("v.written_at").alias("written_at")))
