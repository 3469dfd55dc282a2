"""Keep landed transfers true to the chain.

When a block number lands again under another hash, the chain was reorganised: the
newest block counts, and the rows of the replaced one go. Each micro-batch rewrites the
ranges of block numbers that it touches, as a new version of them::

    <table>/<batch>-<run>/block_range=R/part-*.parquet
    <table>/<batch>-<run>/_READY                         names the ranges; the version counts from here on

Of a replaced block one row stays, without its transfers, so that its late rows are
recognised. A batch starts from the versions of earlier batches only, so applying it
again gives the same rows.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import FEED, TRANSFER_COLUMNS
from ledgerline.sources.fs import Storage
from ledgerline.sources.target import clustered
from ledgerline.streaming.incremental import finish, landings

READY = "_READY"
RANGE = "block_range"
#: Block numbers in a range: about a day of blocks.
RANGE_BLOCKS = 7200
STORED = T.StructType([*FEED.fields, T.StructField("replaced", T.BooleanType())])


def latest(rows: DataFrame) -> DataFrame:
    """The distinct transfers of each block's counting hash, and one row for each replaced hash.

    A hash counts if its first landing is the latest of its block number; of equally
    late ones the greater counts. Rows have the feed's columns and ``replaced``.
    """
    distinct = rows.groupBy(*TRANSFER_COLUMNS, "replaced").agg(F.min("landed_at").alias("landed_at"))
    hashes = distinct.groupBy("block_number", "block_hash").agg(F.min("landed_at").alias("first_at"))
    newest = hashes.groupBy("block_number").agg(F.max(F.struct("first_at", "block_hash")).alias("newest"))
    judged = hashes.join(newest, "block_number").withColumn("counts", F.col("block_hash") == F.col("newest.block_hash"))
    kept = distinct.where("NOT replaced").join(judged.where("counts").select("block_number", "block_hash"), ["block_number", "block_hash"], "left_semi")
    gone = judged.where("NOT counts").select(F.col("first_at").alias("landed_at"), "block_number", "block_hash", F.lit(True).alias("replaced"))
    return kept.unionByName(gone, allowMissingColumns=True).select(*STORED.fieldNames())


def current_folders(spark: SparkSession, table: str, before: int | None = None) -> dict[str, str]:
    """The folder that holds each range now, or held it before a batch."""
    st, found = Storage(spark), {}
    for note in sorted(st.find(f"{table}/*/{READY}")):
        version = note.rsplit("/", 1)[0]
        if before is None or int(version.rsplit("/", 1)[-1].split("-")[0]) < before:
            found |= {name: f"{version}/{name}" for name in json.loads(st.read_text(note))}
    return found


def read_stored(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(STORED).parquet(*folders) if folders else spark.createDataFrame([], STORED)


def read_canonical(spark: SparkSession, table: str) -> DataFrame:
    """The transfers of all counting blocks, each with its earliest landing."""
    return read_stored(spark, list(current_folders(spark, table).values())).where("NOT replaced").drop("replaced")


def apply_blocks(spark: SparkSession, table: str, batch: DataFrame, batch_id: int) -> None:
    """Bring the ranges that a micro-batch touches up to date. Rows without a block are left out."""
    number = F.col("block_number")
    of_range = F.floor(number / RANGE_BLOCKS).cast("long")
    rows = batch.where(F.col("block_hash").isNotNull() & (number > 0)).withColumn("replaced", F.lit(False))
    ranges = sorted(f"{RANGE}={r[0]}" for r in rows.select(of_range).distinct().collect())
    if not ranges:
        return
    known = current_folders(spark, table, before=batch_id)
    rows = rows.unionByName(read_stored(spark, [known[name] for name in ranges if name in known]))
    version = f"{table}/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    clustered(latest(rows).withColumn(RANGE, of_range), RANGE).write.partitionBy(RANGE).parquet(version)
    Storage(spark).write_text(f"{version}/{READY}", json.dumps(ranges))


def run_canonical(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> None:
    """Process every landing available now. A table belongs to one checkpoint."""
    finish(landings(spark, source, max_files_per_trigger, file_pattern).writeStream
           .foreachBatch(lambda batch, batch_id: apply_blocks(spark, table, batch, batch_id))
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
