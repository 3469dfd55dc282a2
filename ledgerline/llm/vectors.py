"""Reading embedding vectors: which rows can be used, and Arrow columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def usable_vectors(embeddings: DataFrame, entry=is_finite) -> DataFrame:
    """vec_id and vector (doubles) of the rows whose vector is whole.

    A vector is whole if it is not null, not empty and `entry` holds for all its entries.
    Vectors of another length than most have nothing to be compared with and are left
    out too; of equally frequent lengths the smaller counts.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.where((F.size("vector") > 0) & F.forall("vector", entry))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column that holds one or more, all of the same length, as rows."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)
