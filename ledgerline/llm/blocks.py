"""Exchange between blocks of documents and tables of distinct words.

Looking every word of a corpus up in a distributed table would shuffle one row per
word. Instead, documents are packed into blocks of a few megabytes. A block asks
each bucket of the table once for each of its distinct words, the bucket answers in
the order asked, and the answers meet the block again under its id. Messages hold
compressed arrays; there is never more than one message per distinct word, and
no group holds more than one block or one bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

BLOCK_BYTES = 10 << 20
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MESSAGE = "part string, block long, bucket int, payload array<binary>"
_ARROW = pa.schema(
    [("part", pa.string()), ("block", pa.int64()), ("bucket", pa.int32()), ("payload", pa.list_(pa.binary()))]
)


def pack(values: np.ndarray | bytes) -> bytes:
    """Compress an array; integers are stored in the narrowest type that holds them."""
    if isinstance(values, bytes):
        return zstandard.ZstdCompressor(1).compress(values)
    if values.dtype.kind in "iu" and len(values):
        least, most = int(values.min()), int(values.max())
        # Beside a negative number, the greatest needs a signed type too: none holds both otherwise but an inexact one.
        values = values.astype(np.promote_types(np.min_scalar_type(least), np.min_scalar_type(-1 - most if least < 0 <= most else most)))
    # Bytes of equal weight lie together, which compresses better.
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    return values.dtype.str.encode() + b" " + zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpack(blob: bytes) -> np.ndarray:
    kind, _, body = blob.partition(b" ")
    dtype = np.dtype(kind.decode())
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(body), np.uint8)
    values = np.ascontiguousarray(planes.reshape(dtype.itemsize, -1).T).view(dtype).reshape(-1)
    return values.astype(np.int64) if dtype.kind in "iu" and dtype != np.uint64 else values


def unpack_bytes(blob: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(blob)


def new_block() -> int:
    """A block's id. It is drawn once and then read from the written table."""
    return uuid.uuid4().int >> 65


def messages(rows: Iterable[tuple[str, int, int, list[bytes]]]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches with a text column into tables of about BLOCK_BYTES."""
    held, size = [], 0
    for batch in batches:
        rows = max(1, int(batch.num_rows * BLOCK_BYTES / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            size += held[-1].get_total_buffer_size() * held[-1].num_rows // max(1, batch.num_rows)
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def bucket_count(spark: SparkSession) -> int:
    """Buckets of a word table, in step with the shuffle partitions set for the data."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit key; it never falls as the key rises."""
    return (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def runs(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket of an ascending array with the slice that it fills."""
    firsts = np.flatnonzero(np.diff(buckets, prepend=-1))
    for first, stop in zip(firsts, np.append(firsts, len(buckets))[1:], strict=True):
        yield int(buckets[first]), slice(int(first), int(stop))


def write(frame: DataFrame, path: str) -> Callable[[str], DataFrame]:
    """Write messages; the result reads the messages of one part.

    The shuffle files behind them go at once: nothing reads them again, and together
    those of all steps would take up more space than the messages.
    """
    spark = frame.sparkSession
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        frame.write.partitionBy("part").option("compression", "uncompressed").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return _reader(spark, path)


def _reader(spark: SparkSession, path: str) -> Callable[[str], DataFrame]:
    schema = "block long, bucket int, payload array<binary>, part string"
    return lambda part: spark.read.schema(schema).parquet(path).where(f"part = '{part}'")


def write_documents(frame: DataFrame, path: str) -> tuple[DataFrame, Callable[[str], DataFrame]]:
    """Write messages, those of the part "documents" in buckets by block: answers then come to them, and they are not shuffled.

    Returns the documents, and what reads the messages of another part. Only a table can
    say that it lies in buckets. It leaves the catalog at once; its files stay.
    """
    spark, name = frame.sparkSession, f"blocks_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = frame.write.format("parquet").partitionBy("part").bucketBy(buckets, "block")
    writer.option("compression", "uncompressed").option("path", path).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} (block long, bucket int, payload array<binary>) USING parquet "
        f"CLUSTERED BY (block) INTO {buckets} BUCKETS LOCATION '{path}/part=documents'"
    )
    documents = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return documents, _reader(spark, path)


def by_bucket(asked: DataFrame, answer: Callable[[pa.Table], pa.Table]) -> DataFrame:
    return asked.groupBy("bucket").applyInArrow(answer, MESSAGE)


def sorted_rows(table: pa.Table, part: str) -> list[list[bytes]]:
    """The payloads of one part in the order of their buckets."""
    chosen = table.filter(pc.equal(table["part"], part)).select(["bucket", "payload"]).to_pylist()
    return [row["payload"] for row in sorted(chosen, key=lambda row: row["bucket"])]
