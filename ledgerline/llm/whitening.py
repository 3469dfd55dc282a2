"""Embedding whitening from variances alone, by the polarisation identity.

The covariance of two dimensions follows from three variances:
2 cov(a, b) = var(a + b) - var(a) - var(b). So tasks only add up squares, of every
dimension and of every sum of two dimensions, and the driver receives one number for
each of them, however many vectors there are.

Entries are counted in whole steps of 1/64, moved by a fixed offset. Squares are taken
of values centred on the nearest whole number below the mean, and what the centring
left over is subtracted exactly; all of it is whole-number arithmetic, so the covariance
is exact before it is rounded once to doubles. Copies of a vector count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.vectors import is_finite, matrix, usable_vectors
from ledgerline.session import new_workspace

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Sums leave the tasks in two parts, so that each part fits a decimal of 38 digits.
LIMB = 1 << 64


def in_steps(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole steps. Entries beyond 64 bits count as not finite."""
    fits = lambda c: is_finite(c) & (F.abs(c) < 2.0**56)
    x = F.transform("vector", lambda c: F.floor(c * STEPS).cast("long") + OFFSET)
    return usable_vectors(embeddings, fits).select("vec_id", x.alias("x"))


def exact(values: np.ndarray) -> np.ndarray:
    """The same whole numbers, as Python integers if squares of their sums could pass 64 bits."""
    most = int(np.abs(values).max(initial=0))
    return values if len(values) * (2 * most) ** 2 < 1 << 62 else values.astype(object)


def exact_sums(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """Adds up, over all batches of x, the vector of whole numbers that `of` makes of each."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch["x"])).astype(object)
                total = part if total is None else total + part
        if total is not None:
            limbs = [divmod(value, LIMB) for value in total]
            parts = [pa.array([Decimal(limb[i]) for limb in limbs], pa.decimal128(38, 0)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(limbs)), pa.int32()), *parts], ["place", "high", "low"])

    parts = fit.mapInArrow(partial, "place int, high decimal(38,0), low decimal(38,0)")
    sums = parts.groupBy("place").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return [int(r.high) * LIMB + int(r.low) for r in sums.orderBy("place").collect()]


def pair_squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The sums of squares of each dimension, followed by its sums with each later dimension."""
    z = exact(x - centre)
    squares = []
    for i in range(z.shape[1]):
        squares += [(z[:, i] ** 2).sum(keepdims=True), ((z[:, i + 1 :] + z[:, i : i + 1]) ** 2).sum(axis=0)]
    return np.concatenate(squares)


@dataclass
class Whitening:
    """Fitted components; `scale` is 0 for those along which the vectors do not differ."""

    n: int
    centre: np.ndarray  # whole numbers
    rest: np.ndarray  # n * (mean - centre), whole numbers
    components: np.ndarray  # one column each
    scale: np.ndarray
    explained: list[float | None]

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The components' values of each vector, of variance 1 over the fitted vectors."""
        away = (x - self.centre).astype(np.float64) - self.rest.astype(np.float64) / self.n
        return away @ self.components * self.scale

    def deviations(self, x: np.ndarray) -> list[int]:
        """n times the distance from the mean, squared."""
        z, n, rest = exact(x - self.centre), self.n, [int(r) for r in self.rest]
        most = int(np.abs(z).max(initial=0))
        small = z.dtype != object and z.shape[1] * most * max(map(abs, rest), default=0) < 1 << 62
        crossed = z @ self.rest if small else z.astype(object) @ np.array(rest, object)
        constant = sum(r * r for r in rest)
        return [n * n * int(a) - 2 * n * int(b) + constant for a, b in zip((z * z).sum(axis=1), crossed, strict=True)]


def fitted(fit: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct vectors in `fit`; None if there are none."""
    n = fit.count()
    if not n:
        return None
    sums = exact_sums(fit, lambda x: exact(x).sum(axis=0))
    centre, rest = (np.array(part, np.int64) for part in zip(*(divmod(s, n) for s in sums), strict=True))
    squares = iter(exact_sums(fit, lambda x: pair_squares(x, centre)))
    size, r = len(sums), [int(v) for v in rest]
    # n * n * variance, of each dimension i and each sum of dimensions i and j.
    own, both = [0] * size, {}
    for i in range(size):
        own[i] = n * next(squares) - r[i] ** 2
        for j in range(i + 1, size):
            both[i, j] = n * next(squares) - (r[i] + r[j]) ** 2
    covariance = np.diag([v / n**2 for v in own])
    for (i, j), v in both.items():
        covariance[i, j] = covariance[j, i] = (v - own[i] - own[j]) / (2 * n**2)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    spread = values > size * np.finfo(float).eps * max(values[0], 0)
    scale = np.where(spread, 1 / np.sqrt(np.where(spread, values, 1)), 0)
    trace = sum(own) / n**2
    explained = [float(max(v, 0) / trace) if trace else None for v in values]
    return Whitening(n, centre, rest, vectors, scale, explained)


def identity_error(fit: DataFrame, whitening: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, measured on all of them."""
    used = np.flatnonzero(whitening.scale)
    if not len(used):
        return None

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used) + 1, len(used)))
        for batch in batches:
            if batch.num_rows:
                w = whitening.apply(matrix(batch["x"]))[:, used]
                total += np.vstack([w.T @ w, w.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "part"])

    sums = fit.mapInArrow(partial, "place int, part double").groupBy("place").agg(F.sum("part").alias("total"))
    means = np.array([r.total for r in sums.orderBy("place").collect()]).reshape(-1, len(used)) / whitening.n
    return float(np.abs(means[:-1] - np.outer(means[-1], means[-1]) - np.eye(len(used))).max())


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: its whitened value and the fit's figures.

    Rows whose vector is null, empty, holds null or non-finite entries or has an unusual
    length are left out; without any other the result is empty. Repeated rows each give
    their rows, but count once in the fit. Along a component where all vectors agree,
    whitened is null. Other columns are not read.
    """
    spark, schema = embeddings.sparkSession, (
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    rows = in_steps(embeddings)
    path = f"{new_workspace(spark, 'whitening')}/distinct"
    rows.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    whitening = fitted(fit, components)
    if whitening is None:
        return spark.createDataFrame([], schema)
    error, count = identity_error(fit, whitening), len(whitening.scale)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["x"])
            each = pa.array(np.repeat(np.arange(len(x)), count))
            # A deviation of more than 38 digits has no column type that holds it.
            deviations = [Decimal(d) if d < 10**38 else None for d in whitening.deviations(x)]
            flat = np.tile(whitening.scale == 0, len(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), whitening.n)),
                    pa.array(deviations, pa.decimal128(38, 0)).take(each),
                    pa.array(whitening.apply(x).ravel(), mask=flat),
                    pa.array(whitening.explained * len(x), pa.float64()),
                    pa.array([error] * len(each), pa.float64()),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings on their 16 main components; a deviation beyond 64 bits is null here."""
    found = whitened(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
