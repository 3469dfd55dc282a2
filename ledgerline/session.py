"""Session settings and the shared working folder of a job.

Every entry point calls :func:`configure`, because the caller may hand over a
session with other defaults. Work files (target tables, the CSV lake, staging and
streaming checkpoints) live under the folder named by ``spark.checkpoint.dir``,
which on a cluster is shared storage. Only a local session without that setting
gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # An aggregate must be hash-partitioned on all its keys: otherwise the
    # deduplication after the token join would inherit the join's partitioning by
    # token address, putting a hot token's rows in one task, and adaptive
    # execution would not split the skewed join partition.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    # A larger row cap is sorted by all tasks instead of being held in one task's memory.
    "spark.sql.execution.topKSortFallbackThreshold": "100000",
    # A hot token's rows are split among tasks before they fill a task; by default only from 256 MB on, and
    # only where they are five times the median, which few shuffle partitions never reach.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    # Shuffles start with many partitions, which adaptive execution merges up to its advisory size: what a
    # task reads and keeps in memory then stays the same as tables grow.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "480",
    # Work files hold mostly hexadecimal text, which takes half the space of the default codec's.
    "spark.sql.parquet.compression.codec": "zstd",
    # Parquet timestamps are written as instants (isAdjustedToUTC).
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Upper bound of an Arrow batch sent to Python workers: lake bodies are whole
# object texts, so batches are bounded by bytes as well as by records.
ARROW_BATCH_BYTES = 256 * 1024 * 1024


def configure(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    current = spark.conf.get(key, None)
    if current is None or not str(current).isdigit() or int(current) > ARROW_BATCH_BYTES:
        spark.conf.set(key, str(ARROW_BATCH_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, or a fresh local one.

    A session that runs on a cluster must name shared storage; a machine-local
    folder would be invisible to the executors, so that case is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for work files")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work folder for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
