"""Streaming validation: set aside every landed transfer row that cannot reach the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.audit import with_reasons
from ledgerline.schemas import FEED


def start_feed_quarantine(spark: SparkSession, source: str, tokens: DataFrame, sink: str,
                          checkpoint: str, available_now: bool = True,
                          file_pattern: str | None = None,
                          max_files_per_trigger: int | None = None):
    """Stream landed rows through the validity rules into a quarantine Parquet table.

    The token check is a stream-static left join against the distinct token
    addresses; rows with at least one reason are appended to ``sink``.
    """
    reader = spark.readStream.schema(FEED)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    bad = with_reasons(stream, tokens).where(F.size("reasons") > 0)
    writer = (bad.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_feed_quarantine(spark: SparkSession, source: str, tokens: DataFrame, sink: str,
                        checkpoint: str, file_pattern: str | None = None,
                        max_files_per_trigger: int | None = None) -> None:
    query = start_feed_quarantine(spark, source, tokens, sink, checkpoint, file_pattern=file_pattern,
                                  max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"feed quarantine failed: {query.exception()}")
