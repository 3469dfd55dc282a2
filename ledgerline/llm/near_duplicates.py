"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature has SYMBOLS symbols of 16 bits, cut into CHUNKS chunks. If two signatures
differ in at most GUARANTEED symbols, then by the pigeonhole principle some chunk
differs in at most CHUNK_ERRORS. Each document therefore enters one bucket for each chunk
and each way to leave out so many of its symbols, and every such pair shares a bucket.
Pairs that share a bucket are confirmed on their full sets of shingles.

Documents with equal sets are one node from the start. Buckets are not expanded into all
their pairs. First, rounds join up the groups of copies: each document is compared with the
one that stands for most of its buckets, then with the nearest of another group. Then the
signatures of bucket members that are still in different groups are compared within tasks,
large buckets block by block. Members within the distance of FARTHEST of another one meet
again with their full sets, and only links that join up further groups leave the task: one
less than there are groups at most. Further symbols, which enter no bucket, make the
distance precise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import in_slices, mixed, word_keys
from ledgerline.session import new_workspace

SHINGLE_WORDS = 5
#: Two documents are linked if their sets have this percentage of their union in common.
SIMILAR_PERCENT = 75

CHUNKS = 14
CHUNK_SYMBOLS = 6
CHUNK_ERRORS = 1
SYMBOLS = CHUNKS * CHUNK_SYMBOLS
#: All pairs of signatures with no more different symbols than this meet in a bucket.
GUARANTEED = CHUNKS * (CHUNK_ERRORS + 1) - 1
#: Symbols for the distance alone; their low 4 bits are kept.
FURTHER = 4 * SYMBOLS
#: Linked sets differ in 100 symbols of 420 at most, on average. Of those at the limit, one in
#: 300,000 differs in more than this and is given up before its sets are compared.
FARTHEST = 141
#: Members of a large bucket that are held together, on average; two blocks meet at once.
BLOCK_MEMBERS = 256

CELL_COLUMNS = ["cell", "block", "other", "component", "size", "slot", "node", "signature"]
CELL_SCHEMA = "cell long, block long, other long, component long, size long, slot int, node long, signature binary"

_RANDOM = np.random.default_rng(20240501)
_FACTORS = _RANDOM.integers(0, 1 << 32, SYMBOLS + FURTHER, np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, SYMBOLS + FURTHER, np.uint32)
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_CHUNK_PLACES = _RANDOM.integers(0, 1 << 63, CHUNK_SYMBOLS, np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, hashed and ascending."""
    keys, counts = word_keys(texts)
    padded = np.concatenate([keys, np.zeros(SHINGLE_WORDS, np.uint64)])
    whole = sum((padded[i : i + len(keys)] * place for i, place in enumerate(_PLACES)), np.uint64(0))
    whole, stops = mixed(np.asarray(whole, np.uint64)), np.cumsum(counts)
    for stop, count in zip(stops.tolist(), counts.tolist(), strict=True):
        start = stop - count
        if count >= SHINGLE_WORDS:
            yield np.unique(whole[start : stop - SHINGLE_WORDS + 1])
        else:
            one = (keys[start:stop] * _PLACES[:count]).sum(dtype=np.uint64) + np.uint64(count)
            yield mixed(np.array([one] * (count > 0), np.uint64))


def signature(shingles: np.ndarray) -> bytes:
    """The least hash by each of the hash functions: 16 bits of the first SYMBOLS, 4 of the others."""
    small, least = shingles.astype(np.uint32)[:, None], np.full(SYMBOLS + FURTHER, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(small), 512):
        least = np.minimum(least, (small[at : at + 512] * _FACTORS + _SHIFTS).min(axis=0))
    further = (least[SYMBOLS:] & np.uint32(15)).astype(np.uint8)
    return least[:SYMBOLS].astype(np.uint16).tobytes() + (further[::2] * 16 + further[1::2]).tobytes()


def symbols(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that enter buckets and the further ones, two in a byte; one row for each signature."""
    rows = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(-1, 2 * SYMBOLS + FURTHER // 2)
    return np.ascontiguousarray(rows[:, : 2 * SYMBOLS]).view(np.uint16), rows[:, 2 * SYMBOLS :]


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of all buckets that each signature enters, one row each."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK_SYMBOLS).astype(np.uint64) * _CHUNK_PLACES
    # Leaving one symbol out is taking it from the sum; chunk and place tell the keys apart.
    kept = chunks.sum(axis=2, dtype=np.uint64)[:, :, None] - chunks
    which = np.arange(SYMBOLS, dtype=np.uint64).reshape(CHUNKS, CHUNK_SYMBOLS)
    return mixed(mixed(kept) + which).reshape(-1, SYMBOLS).view(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sizes, prints, signatures = [], [], []
        for shingles in shingle_sets(batch["text"]):
            sizes.append(len(shingles))
            prints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(signature(shingles))
        columns = [
            batch["doc_id"],
            pa.array(sizes, pa.int64()),
            pa.array(prints, pa.binary()),
            pa.array(signatures, pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "same", "signature"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(at, 5000) for at in range(0, batch.num_rows, 5000)):
            keys = bucket_keys(symbols(part["signature"])[0])
            slots = np.tile(np.arange(SYMBOLS, dtype=np.int32), len(keys))
            ids, sizes = (np.repeat(part[name].to_numpy(), SYMBOLS) for name in ("node", "size"))
            columns = [pa.array(values) for values in (keys.ravel(), slots, ids, sizes)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "slot", "node", "size"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = [s.view(np.int64) for s in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def _first_shared(different: np.ndarray) -> np.ndarray:
    """The first bucket that each pair shares, by its different symbols, or -1."""
    chunks = different.reshape(-1, CHUNKS, CHUNK_SYMBOLS)
    shared = chunks.sum(axis=2) <= CHUNK_ERRORS
    first = shared.argmax(axis=1)
    left_out = chunks[np.arange(len(chunks)), first].argmax(axis=1)
    return np.where(shared.any(axis=1), first * CHUNK_SYMBOLS + left_out, -1)


def _met(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The pairs of near signatures in each cell, a run of rows; each from its first shared bucket only.

    Yields arrays of row, other row and distance.
    """
    cell, block, other, component, size, slot = (rows[name].to_numpy() for name in CELL_COLUMNS[:6])
    chunked, further = symbols(rows["signature"])
    left, step = np.arange(len(cell)), 1
    while len(left):
        # Rows of one cell lie together: each round compares rows that are one step further apart.
        left = left[left + step < len(cell)]
        left = left[cell[left] == cell[left + step]]
        right = left + step
        small, large = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        fit = (component[left] != component[right]) & (small * 100 >= large * SIMILAR_PERCENT)
        fit &= (block[left] != block[right]) | (block[left] == other[left])
        a, b = left[fit], right[fit]
        different = chunked[a] != chunked[b]
        first = _first_shared(different) == slot[a]
        a, b, distance = a[first], b[first], different[first].sum(axis=1)
        both = further[a] ^ further[b]
        distance = distance + (both > 15).sum(axis=1) + ((both & 15) > 0).sum(axis=1)
        near = distance <= FARTHEST
        yield a[near], b[near], distance[near]
        step += 1


def _pairs(a: np.ndarray, b: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (a, b, distance)], ["a", "b", "distance"])


def nearest_partners(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Each row's nearest partner in its cell, if it has one."""
    node = rows["node"].to_numpy()
    least, partner = np.full(len(node), FARTHEST + 1), np.arange(len(node))
    for a, b, distance in _met(rows):
        for one, its in ((a, b), (b, a)):
            nearer = distance < least[one]
            least[one[nearer]], partner[one[nearer]] = distance[nearer], its[nearer]
    met = np.flatnonzero(least <= FARTHEST)
    return _pairs(node[met], node[partner[met]], least[met])


def rows_with_partners(rows: pa.RecordBatch) -> pa.RecordBatch:
    """The rows that are near to another one of their cell."""
    found = np.zeros(rows.num_rows, bool)
    for a, b, _ in _met(rows):
        found[a] = found[b] = True
    return rows.filter(pa.array(found))


def links_of_cells(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Links, confirmed on the full sets, that join up all groups of a cell which any link joins.

    A cell of n groups gives n - 1 links at most: a pair whose groups are joined already
    needs no comparison.
    """
    cell, component, node = (rows[name].to_numpy() for name in ("cell", "component", "node"))
    values, ends = rows["shingles"].flatten().to_numpy(), np.cumsum(pc.list_value_length(rows["shingles"]).to_numpy())
    sets, joined, found = np.split(values, ends[:-1]), {}, []

    def group(row: int) -> tuple[int, int]:
        name = (cell[row], component[row])
        while (above := joined.get(name, name)) != name:
            joined[name] = joined.get(above, above)
            name = above
        return name

    pairs = np.concatenate([np.empty((0, 3), np.int64), *(np.stack(met, axis=1) for met in _met(rows))])
    for a, b, distance in pairs[np.argsort(pairs[:, 2], kind="stable")].tolist():
        one, other = group(a), group(b)
        if one != other:
            common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if common * 100 >= SIMILAR_PERCENT * (len(sets[a]) + len(sets[b]) - common):
                joined[one] = other
                found.append((node[a], node[b], distance))
    return _pairs(*np.array(found, np.int64).reshape(-1, 3).T)


def _by_cell(batches: Iterator[pa.RecordBatch], of: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply `of` to whole cells; the last cell of a batch waits for the rest of its rows."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        cells = rows["cell"].to_numpy()
        last = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if last:
            yield of(rows.slice(0, last))
        held = rows.slice(last)
    if held is not None and held.num_rows:
        yield of(held)


class _Workspace:
    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.path, self.count = spark, new_workspace(spark, "near-duplicates"), 0

    def written(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.path}/{self.count}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)


def components(edges: DataFrame, work: _Workspace) -> DataFrame:
    """node and component (its smallest node) of every node with an edge a > b.

    Every round hangs larger neighbours, then smaller ones, on the smallest neighbour,
    until each node hangs on its component's smallest node alone.
    """
    edges, before = work.written(edges.distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        moved = smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        hung = least.select("a", F.col("least").alias("b"))
        edges, before = work.written(hung.unionByName(moved).distinct()), state


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs a > b, those that are similar enough on their full sets."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("common"), (F.size("of_a") + F.size("of_b")).alias("total")
    )
    return common.where(F.col("common") * 100 >= SIMILAR_PERCENT * (F.col("total") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs.

    A document's set holds its distinct runs of five words, or all its words as one if
    there are fewer. A null or empty text has an empty set and is linked with nothing.
    component_id is the smallest doc_id that links lead to, and kept marks that
    document. Rows with the same doc_id count as one document; rows without one are
    linked with nothing and kept.
    """
    work = _Workspace(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_shingles long, same binary, signature binary"
    features = work.written(source.mapInArrow(_features, schema))
    # One node for each distinct set, named by its smallest document.
    full = features.where("n_shingles > 0 AND doc_id IS NOT NULL")
    alike = [F.first("signature").alias("signature"), F.first("n_shingles").alias("size")]
    nodes = work.written(full.groupBy("same").agg(F.min("doc_id").alias("node"), *alike))
    members = work.written(full.select("doc_id", "same").join(nodes.select("same", "node"), "same").select("doc_id", "node").distinct())
    texts = source.withColumnRenamed("doc_id", "node")

    entered = nodes.select("node", "size", "signature").mapInArrow(_buckets, "key long, slot int, node long, size long")
    filled = entered.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    buckets = work.written(entered.join(filled.where("low != high").select("key"), "key"))
    asked = buckets.select("node").distinct()
    sets = work.written(texts.join(asked, "node").mapInArrow(_sets, "node long, shingles array<long>"))

    links = work.written(nodes.select(F.col("node").alias("a"), F.col("node").alias("b")).where("false"))
    groups, before, turn = links.toDF("node", "component"), None, 0
    while True:
        apart = work.written(_apart(buckets, groups))
        sizes = apart.groupBy("key", "component").count().groupBy("key")
        sizes = sizes.agg(F.sum("count").alias("members"), F.expr("(pow(sum(count), 2) - sum(pow(count, 2))) / 2 AS pairs"))
        waiting, possible = sizes.agg(F.sum("members"), F.sum("pairs")).first()
        if not possible:
            break
        # Another round pays while a tenth of the pairs that are apart joins up.
        last = possible <= waiting or (turn > 1 and possible > 0.9 * before)
        if last:
            found = _links(work.written(_cells(apart, nodes).mapInArrow(partial(_by_cell, of=rows_with_partners), CELL_SCHEMA)), sets)
        else:
            found = _confirmed(_nearest_pairs(apart, nodes) if turn else _likely_pairs(apart), sets)
        links = work.written(links.unionByName(found))
        if last:
            break
        groups, before, turn = components(links, work), possible, turn + 1
    # Copies under several ids tie their nodes together as well.
    tied = members.where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = components(links.unionByName(tied), work)

    found = features.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def _apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of those buckets whose members are in different groups."""
    labelled = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return labelled.join(spread.where("low != high").select("key"), "key").select("key", "slot", "node", "size", "component")


def _likely_pairs(apart: DataFrame) -> DataFrame:
    """Each document with the one that stands for most of the buckets it is in.

    A bucket's member of least hash stands for it, so that a group of copies agrees on a
    few.
    """
    one = [F.col("node").alias("one"), F.col("size").alias("its_size"), F.col("component").alias("its")]
    choice = F.min(F.struct(F.xxhash64("node"), *one)).alias("c")
    chosen = apart.groupBy("key").agg(choice).select("key", "c.one", "c.its_size", "c.its")
    fitting = F.least("size", "its_size") * 100 >= F.greatest("size", "its_size") * SIMILAR_PERCENT
    shared = apart.join(chosen, "key").where("component != its").where(fitting).groupBy("node", "one").count()
    best = shared.groupBy("node").agg(F.max_by("one", F.struct("count", "one")).alias("one"))
    return _ordered(best, "node", "one")


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """The distinct pairs as a > b."""
    return pairs.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct()


def _cells(apart: DataFrame, nodes: DataFrame) -> DataFrame:
    """The members of each bucket with their signatures, dealt into cells that lie together.

    A large bucket is dealt into blocks, and each two blocks meet in a cell of their own,
    so that no task holds more than two blocks of one bucket.
    """
    blocks = apart.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks"))
    dealt = apart.join(blocks, "key").withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    signed = dealt.join(nodes.select("node", "size", "signature"), ["node", "size"])
    meeting = signed.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    cell = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    return _together(meeting.withColumn("cell", cell).select(*CELL_COLUMNS))


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def _nearest_pairs(apart: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each document with its nearest partner of another group that shares a bucket with it."""
    near = _cells(apart, nodes).mapInArrow(partial(_by_cell, of=nearest_partners), "a long, b long, distance long")
    return _ordered(near.groupBy("a").agg(F.min_by("b", F.struct("distance", "b")).alias("b")), "a", "b")


def _links(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join up all groups which any link within a cell joins.

    The rows of cells are those near to another one. Their full sets meet in the cell, so
    that what leaves it grows with its rows and not with its pairs.
    """
    full = _together(rows.join(sets, "node").select(*CELL_COLUMNS, "shingles"))
    return _ordered(full.mapInArrow(partial(_by_cell, of=links_of_cells), "a long, b long, distance long"), "a", "b")


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, one of each kept."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
