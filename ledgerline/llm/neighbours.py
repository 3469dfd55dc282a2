"""Approximate nearest neighbours through a hierarchical k-means tree.

The tree is fitted on a bounded sample and splits it until its leaves are small. Every
vector is then filed under the leaf that it descends to. A search visits leaves best bin
first: a priority queue holds the tree's open branches, and the one whose centre is
nearest to the query is opened next. How many leaves a search must visit is calibrated:
some queries are compared with all vectors, and visits are widened until the wanted
share of their true neighbours lies in visited leaves.

The searches of one branch of the tree run together, so that a query travels to each
branch once, not to each leaf. Branches and their searches are dealt out in blocks, which
bounds what one task holds. Equal vectors are filed once with the smallest of their ids,
which are all that a result can name, so that a much repeated vector costs no more than
any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.vectors import matrix, usable_vectors
from ledgerline.session import new_workspace

NEIGHBOURS = 10
#: Vectors that the tree is fitted on; more of them would give smaller leaves.
SAMPLE = 20_000
#: A node is split into this many, until it holds no more than LEAF vectors of the sample.
BRANCHING, LEAF, ROUNDS = 16, 50, 8
#: Queries compared with all vectors, and the share of their neighbours that visits must reach.
CALIBRATION, RECALL = 200, 0.96
#: Vectors, and searches, that one task compares.
FILED_BLOCK, SEARCH_BLOCK = 100_000, 50_000
#: Rounding of a distance that is worked out from products, as a share of the squared lengths.
ROUNDING = 1e-12


@dataclass
class Tree:
    """Nodes by number, the root first. Leaves are numbered apart; `branch` is the root's child above a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    branch: list[int] = field(default_factory=list)

    def add(self, centre: np.ndarray) -> int:
        self.centres.append(centre)
        self.children.append([])
        self.leaf.append(-1)
        return len(self.leaf) - 1

    def file(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point descends to, by the nearest centre at every node."""
        found, open_nodes = np.zeros(len(points), np.int32), [(0, np.arange(len(points)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
            elif len(rows):
                below = self.children[node]
                nearest = squares(points[rows], np.array([self.centres[c] for c in below])).argmin(axis=1)
                open_nodes += [(c, rows[nearest == i]) for i, c in enumerate(below)]
        return found

    def visits(self, points: np.ndarray) -> Iterator[Iterator[int]]:
        """For each point, the leaves in the order in which a search opens them."""
        centres = np.array(self.centres)
        for at in range(0, len(points), 256):
            for away in squares(points[at : at + 256], centres):
                yield self._opened(away.tolist())

    def _opened(self, away: list[float]) -> Iterator[int]:
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            for child in self.children[node]:
                heapq.heappush(queue, (away[child], child))


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b, but for rounding."""
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)


def k_means(points: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(ROUNDS):
        near = squares(points, centres).argmin(axis=1)
        used = np.unique(near)
        centres = np.array([points[near == c].mean(axis=0) for c in used])
    return centres, squares(points, centres).argmin(axis=1)


def grow(sample: np.ndarray, leaf: int = LEAF) -> Tree:
    """Split the sample, which holds at least one vector, into a tree of clusters."""
    tree, random, leaves = Tree(), np.random.default_rng(0), 0
    open_nodes = [(tree.add(sample.mean(axis=0)), np.arange(len(sample)), None)]
    while open_nodes:
        node, rows, branch = open_nodes.pop()
        parts = []
        if len(rows) > leaf:
            centres, near = k_means(sample[rows], min(BRANCHING, len(rows)), random)
            parts = [(centre, rows[near == i]) for i, centre in enumerate(centres)]
        # Vectors that differ too little to be told apart stay in one leaf.
        if sum(len(part) > 0 for _, part in parts) < 2:
            tree.leaf[node], leaves = leaves, leaves + 1
            tree.branch.append(branch or 0)
            continue
        for centre, part in parts:
            child = tree.add(centre)
            tree.children[node].append(child)
            open_nodes.append((child, part, child if branch is None else branch))
    return tree


def nearest(query: np.ndarray, filed: np.ndarray, away: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of `filed` that can be among the k nearest, with their exact distances.

    `away` holds squared distances but for rounding; rows within the rounding of the k-th are kept.
    """
    if len(away) > k:
        rounding = ROUNDING * (query @ query + (filed * filed).sum(axis=1).max())
        rows = np.flatnonzero(~(away > np.partition(away, k - 1)[k - 1] + rounding))
    else:
        rows = np.arange(len(away))
    return rows, np.sqrt(((filed[rows] - query) ** 2).sum(axis=1))


def compared(found: DataFrame, k: int) -> DataFrame:
    """Each query's k nearest of the rows query, score, vec_id."""
    order = Window.partitionBy("query").orderBy("score", "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def distinct_vectors(points: DataFrame, ids: int) -> DataFrame:
    """Each vector once, with the smallest `ids` ids of its rows in order."""
    order = Window.partitionBy("vector").orderBy("vec_id")
    few = points.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= ids)
    return few.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))


def filed_under(vectors: DataFrame, tree: Tree) -> DataFrame:
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = tree.file(matrix(batch["vector"]))
                branches = np.array(tree.branch, np.int32)[leaves]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves), pa.array(branches)], [*batch.schema.names, "leaf", "branch"])

    return vectors.mapInArrow(file, "vector array<double>, ids array<long>, leaf int, branch int")


def calibrated_visits(filed: DataFrame, tree: Tree, queries: np.ndarray, k: int, recall: float) -> tuple[int, float]:
    """The leaves that searches must visit, and the share of true neighbours found so."""

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors, leaves, out = matrix(batch["vector"]), batch["leaf"].to_numpy(), []
            for number, (query, away) in enumerate(zip(queries, squares(queries, vectors), strict=True)):
                rows, scores = nearest(query, vectors, away, k + 1)
                ids = batch["ids"].take(pa.array(rows)).to_pylist()
                out += [(number, s, i[0], leaf) for s, i, leaf in zip(scores.tolist(), ids, leaves[rows].tolist(), strict=True) if s]
            columns = zip(*out, strict=True) if out else [[], [], [], []]
            types = [pa.int32(), pa.float64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["query", "score", "vec_id", "leaf"])

    true = compared(filed.mapInArrow(brute_force, "query int, score double, vec_id long, leaf int"), k)
    leaves = [[] for _ in queries]
    for row in true.select("query", "leaf").collect():
        leaves[row.query].append(row.leaf)
    # How many leaves a search had opened when it came to each true neighbour.
    needed = []
    for wanted, opened in zip(leaves, tree.visits(queries), strict=True):
        place = {leaf: i for i, leaf in enumerate(opened, 1)}
        needed += [place[leaf] for leaf in wanted]
    visits, needed = 1, np.array(needed or [1])
    while (needed <= visits).mean() < recall:
        visits += 1
    return visits, float((needed <= visits).mean())


def searches(queries: DataFrame, tree: Tree, sizes: dict[int, int], visits: int, k: int) -> DataFrame:
    """For each query and branch, the leaves to compare it with; `sizes` has the leaves in use.

    A search goes on beyond `visits` leaves until it has seen k vectors.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, branches, chosen = [], [], []
            for row, opened in enumerate(tree.visits(matrix(batch["vector"]))):
                seen, by_branch = 0, {}
                for n, leaf in enumerate(opened):
                    if n >= visits and seen >= k:
                        break
                    if leaf in sizes:
                        seen += sizes[leaf]
                        by_branch.setdefault(tree.branch[leaf], []).append(leaf)
                rows += [row] * len(by_branch)
                branches += by_branch
                chosen += by_branch.values()
            columns = [c.take(pa.array(rows, pa.int64())) for c in (batch["query"], batch["vector"])]
            columns += [pa.array(branches, pa.int32()), pa.array(chosen, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["query", "vector", "branch", "leaves"])

    return queries.select("query", "vector").mapInArrow(visit, "query long, vector array<double>, branch int, leaves array<int>")


def compare(k: int):
    """Compares the searches of one block with the vectors of one block, leaf by leaf."""

    def pairs(asked: pa.Table, filed: pa.Table) -> pa.Table:
        out = []
        if asked.num_rows and filed.num_rows:
            queries, vectors = matrix(asked["vector"]), matrix(filed["vector"])
            names, ids, leaves = asked["query"].to_numpy(), filed["ids"], filed["leaf"].to_numpy()
            asking = {}
            for row, chosen in enumerate(asked["leaves"].to_pylist()):
                for leaf in chosen:
                    asking.setdefault(leaf, []).append(row)
            order = np.argsort(leaves, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(leaves[order])) + 1):
                here, own = np.array(asking.get(leaves[rows[0]], []), np.int64), vectors[rows]
                for at in range(0, len(here), 256):
                    some = here[at : at + 256]
                    for query, away in zip(some, squares(queries[some], own), strict=True):
                        near, scores = nearest(queries[query], own, away, k)
                        out.append((np.full(len(near), names[query]), rows[near], scores))
        if not out:
            return pa.table({"query": pa.array([], pa.int64()), "score": pa.array([], pa.float64()), "ids": pa.array([], pa.list_(pa.int64()))})
        query, row, score = map(np.concatenate, zip(*out, strict=True))
        # Of all leaves of the block, each query's nearest vectors, all of a tie kept.
        order = np.lexsort([score, query])
        query, row, score = query[order], row[order], score[order]
        starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]])
        sizes = np.diff(np.r_[starts, len(query)])
        last = np.repeat(score[starts + np.minimum(sizes, k) - 1], sizes)
        keep = score <= last
        return pa.table({"query": query[keep], "score": score[keep], "ids": ids.take(pa.array(row[keep]))})

    return pairs


def blocked(rows: DataFrame, own: str, other: str, by: Column, blocks: dict[int, tuple[int, int]], place: int) -> DataFrame:
    """Deal the rows of each branch into its blocks, and repeat them for each block of the other side.

    `blocks` has the number of blocks of both sides by branch; only branches of several are in it.
    """
    of = lambda i: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for b, n in blocks.items() for x in (b, n[i])]), F.col("branch")), F.lit(1)) if blocks else F.lit(1)
    rows = rows.withColumn(own, F.pmod(F.xxhash64(by), of(place)).cast("int"))
    return rows.withColumn(other, F.explode(F.sequence(F.lit(0), of(1 - place) - 1)))


def nearest_vectors(
    embeddings: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL, sample: int = SAMPLE, leaf: int = LEAF,
    filed_block: int = FILED_BLOCK, search_block: int = SEARCH_BLOCK,
) -> DataFrame:
    """query_id, rank, vec_id and score (the distance) of the k nearest found for each query.

    Every other usable vector can be found; ties go to the smaller id. `recall` is the share of
    the calibrating queries' true neighbours that lie in visited leaves. With fewer than k
    others, all are returned. Rows without an id or whose vector is null, empty, zero, holds
    null or non-finite entries or has an unusual length take no part. A query never finds rows
    of its own id; repeated rows count once. Other columns are not read.
    """
    spark, schema = embeddings.sparkSession, "query_id long, rank int, vec_id long, score double, recall double"
    points = usable_vectors(embeddings).where("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
    work = new_workspace(spark, "neighbours")
    # One id more than asked for, since a query leaves out itself.
    distinct_vectors(points, k + 1).write.parquet(f"{work}/vectors")
    vectors = spark.read.parquet(f"{work}/vectors")
    queries = points.where(is_query).distinct()
    queries.groupBy("vector").agg(F.min("vec_id").alias("query")).write.parquet(f"{work}/queries")
    asked = spark.read.parquet(f"{work}/queries")
    size = vectors.count()
    if not size:
        return spark.createDataFrame([], schema)
    chance = F.pmod(F.xxhash64(F.col("ids")[0], F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, sample / size) * (1 << 30))
    drawn = vectors.where(chance).select("vector").limit(2 * sample).toArrow()["vector"]
    tree = grow(matrix(drawn) if len(drawn) else matrix(vectors.select("vector").limit(1).toArrow()["vector"]), leaf)
    filed_under(vectors, tree).write.parquet(f"{work}/filed")
    filed = spark.read.parquet(f"{work}/filed")
    leaves = filed.groupBy("leaf").agg(F.count("*").alias("vectors"), F.sum(F.size("ids")).alias("ids")).collect()
    tests = asked.orderBy(F.xxhash64("query"), "query").limit(CALIBRATION).select("vector").toArrow()["vector"]
    if not len(tests):
        return spark.createDataFrame([], schema)
    visits, reached = calibrated_visits(filed, tree, matrix(tests), k, recall)
    searches(asked, tree, {r.leaf: r.ids for r in leaves}, visits, k + 1).write.parquet(f"{work}/searches")
    search = spark.read.parquet(f"{work}/searches")
    held = {r.branch: r["count"] for r in search.groupBy("branch").count().collect()}
    filled: dict[int, int] = {}
    for r in leaves:
        filled[tree.branch[r.leaf]] = filled.get(tree.branch[r.leaf], 0) + r.vectors
    blocks = {b: (-(-held.get(b, 1) // search_block), -(-n // filed_block)) for b, n in filled.items()}
    blocks = {b: n for b, n in blocks.items() if n != (1, 1)}
    key = ["branch", "search_block", "filed_block"]
    left = blocked(search, "search_block", "filed_block", F.col("query"), blocks, 0).groupBy(*key)
    right = blocked(filed, "filed_block", "search_block", F.col("ids")[0], blocks, 1).groupBy(*key)
    found = left.cogroup(right).applyInArrow(compare(k + 1), "query long, score double, ids array<long>")
    best = compared(found.select("query", "score", F.explode("ids").alias("vec_id")), k + 1)
    results = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    # All queries of one vector share its search.
    each = queries.join(asked.join(results, "query"), "vector").select(F.col("vec_id").alias("query_id"), "near")
    others = F.slice(F.filter("near", lambda r: r["vec_id"] != F.col("query_id")), 1, k)
    ranked = each.select("query_id", F.posexplode(others).alias("place", "found"))
    return ranked.select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score", F.lit(reached).alias("recall"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest embeddings of each embedding whose id is divisible by 100."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
