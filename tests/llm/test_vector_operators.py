"""Operators on embeddings against plain numpy and brute force. All vectors are made up."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import neighbours, whitening

SCHEMA = "vec_id long, embedding array<double>, vector string, n int"
NAN, INF = float("nan"), float("inf")
ODD = [None, [], [0.5, None, 1.0, 2.0], [NAN] * 4, [1.0, INF, 0.0, 0.0], [1.0, 2.0]]


def table(spark, vectors, odd=ODD):
    rows = [(i, None if v is None else list(map(lambda x: x if x is None else float(x), v))) for i, v in enumerate([*vectors, *odd])]
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    centres = draw.normal(0, 3, (12, 4))
    points = centres[draw.integers(0, 12, 700)] + draw.normal(0, 1, (700, 4))
    points[200:420] = points[0]  # one vector with a third of all rows
    points[500] = 0
    return points


def test_whitened_values_equal_a_plain_decomposition(spark, vectors):
    found = whitening.whitened(table(spark, vectors), 3).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    mean = [Fraction(int(t), n) for t in total]
    covariance = np.array([[float(sum((int(r[i]) - mean[i]) * (int(r[j]) - mean[j]) for r in fit) / n) for j in range(4)] for i in range(4)])
    values, components = np.linalg.eigh(covariance)
    expected = (x - total / n) @ components[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * len(vectors) and set(found.n) == {n}
    got = found.whitened.to_numpy().reshape(-1, 3)
    assert np.abs(got * np.sign(got[1]) - expected * np.sign(expected[1])).max() < 1e-8
    assert [int(d) for d in found.deviation[found.component == 1]] == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert found.explained[:3].to_numpy() == pytest.approx(values[::-1][:3] / values.sum())
    assert found.identity_error.max() < 1e-9


def test_whitening_is_exact_for_values_far_apart(spark):
    found = whitening.whitened(table(spark, [[1e12, 1.0], [1e12, 2.0], [1e12, 4.0]], []), 2).orderBy("vec_id", "component").collect()
    assert [r.whitened for r in found[1::2]] == [None] * 3  # along the first entry, all vectors agree
    steps = np.array([64, 128, 256])
    assert [int(r.deviation) for r in found[::2]] == ((3 * steps - steps.sum()) ** 2).tolist()


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]]])
def test_whitening_of_few_rows(spark, rows):
    found = whitening.whitened(table(spark, rows, [None]), 2).collect()
    assert [(r.whitened, r.explained, r.identity_error) for r in found] == [(None, None, None)] * 2 * len(rows)


def brute_force(vectors, queries, k):
    for q in queries:
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        yield q, [(i, away[i]) for i in np.lexsort([np.arange(len(vectors)), away]) if i != q and vectors[i].any()][:k]


@pytest.mark.parametrize("blocks", [{}, {"filed_block": 40, "search_block": 7}])
def test_all_neighbours_are_found_where_full_recall_is_asked_for(spark, vectors, blocks):
    found = neighbours.nearest_vectors(table(spark, vectors), F.col("vec_id") % 5 == 0, recall=1.0, leaf=20, **blocks).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    queries = [i for i in range(0, len(vectors), 5) if vectors[i].any()]
    assert set(by_query) == set(queries)
    for q, near in brute_force(vectors, queries, 10):
        assert [i for i, _ in by_query[q]] == [i for i, _ in near]
        assert [s for _, s in by_query[q]] == pytest.approx([s for _, s in near])


def test_recall_of_unseen_queries(spark):
    points = np.random.default_rng(5).normal(0, 1, (4000, 8))
    found = neighbours.nearest_vectors(table(spark, points), F.col("vec_id") % 8 == 0, recall=0.95, leaf=20).collect()
    true = {(q, i) for q, near in brute_force(points, range(0, 4000, 8), 10) for i, _ in near}
    assert len(found) == len(true)
    assert len({(r.query_id, r.vec_id) for r in found} & true) >= 0.92 * len(true)


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0], [3.0, 4.0]]])
def test_fewer_vectors_than_neighbours(spark, rows):
    found = neighbours.nearest_vectors(table(spark, rows, [None, [0.0, 0.0]]), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, len(rows)))
