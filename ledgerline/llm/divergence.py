"""How the sources of each language differ in their words.

Sources of one language are compared by the smoothed shares of the words that the
language uses often, with a chi-square-like distance in whole numbers. Comparing every
pair of sources word by word would emit a row for each pair that shares a word. Instead,
words are counted once into an index that lists, for each word, the sources that use it.
A task then takes its part of the index source by source: it scatters the source's words,
through the index, into one dense row of sums, with a place for each other source.

A source without a word still has a smoothed share of it, its baseline. Rows are summed
as if no other source used any of the source's words, and only words that both use are
corrected, so that absent words cost nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import in_slices
from ledgerline.session import new_workspace

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
#: Words that a task counts before it hands them on.
COUNTED = 200_000
#: Places of sums that a task holds before it hands them on.
SUMMED = 4_000_000
#: Bytes that are no part of a word become spaces; A-Z become a-z.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Partial counts of words, and of the documents that hold them, by language and source."""
    counted: dict[tuple, tuple[Counter, Counter]] = {}

    def rows() -> pa.RecordBatch:
        out = [(*group, word, n, docs[word]) for group, (words, docs) in counted.items() for word, n in words.items()]
        counted.clear()
        lang, source, word, n, docs = zip(*out, strict=True) if out else [[]] * 5
        texts = [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(word, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([*texts, pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "source", "term", "n", "docs"])

    for batch in in_slices(batches):
        texts = pc.cast(batch["text"], pa.large_binary()).to_pylist()
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
            found = text.translate(LETTERS).split()
            words, docs = counted.setdefault((lang, source), (Counter(), Counter()))
            words.update(found)
            docs.update(set(found))
        if sum(len(words) for words, _ in counted.values()) > most:
            yield rows()
    yield rows()


def term_index(docs: DataFrame, least: int, counted: int) -> DataFrame:
    """Per language, each word of at least `least` documents with its count in every source that uses it.

    A word has at most one entry for each source; the comparison has one row for each pair of them.
    """
    counts = docs.mapInArrow(partial(count_terms, most=counted), "lang string, source string, term string, n long, docs long")
    by_source = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    uses = F.collect_list(F.struct("source", "n")).alias("uses")
    index = by_source.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), uses)
    return index.where(F.col("docs") >= least).drop("docs")


def distance(p, q):
    """The part of one word in the distance of two shares, for whole numbers or arrays of them."""
    return (p - q) * (p - q) // (p + q)


def shares(counts: np.ndarray, tokens: int, terms: int) -> np.ndarray:
    """Smoothed shares of one source or language, exact for counts of any size."""
    distinct, back = np.unique(counts, return_inverse=True)
    return np.array([1 + SCALE * (n + 2) // (tokens + 2 * terms) for n in distinct.tolist()], np.int64)[back]


@dataclass
class Language:
    """A language's kept words and their occurrences, and the same of its sources."""

    terms: int
    tokens: int
    sources: list[str]
    source_tokens: list[int]

    def __post_init__(self) -> None:
        self.place = {source: i for i, source in enumerate(self.sources)}
        self.baseline = np.concatenate([shares(np.zeros(1, np.int64), n, self.terms) for n in self.source_tokens])


def compare_sources(languages: dict[str, Language], top: int, summed: int):
    """Sums over a part of the index: for pairs of sources, and each source's most typical words."""

    def of_language(lang: str, rows: pa.RecordBatch, sums: dict) -> Iterator[tuple]:
        known, uses = languages[lang], rows["uses"]
        entries, counts = uses.flatten(), pc.list_value_length(uses).to_numpy()
        peer = np.array([known.place[s] for s in entries.field("source").to_pylist()], np.int64)
        n, term = entries.field("n").to_numpy(), np.repeat(np.arange(len(counts)), counts)
        starts, share = np.cumsum(counts) - counts, np.zeros(len(n), np.int64)
        by_source = np.split(order := np.argsort(peer, kind="stable"), np.flatnonzero(np.diff(peer[order])) + 1)
        for own in by_source:
            share[own] = shares(n[own], known.source_tokens[peer[own[0]]], known.terms)
        usual, base = shares(rows["n"].to_numpy(), known.tokens, known.terms), known.baseline
        for own in by_source:
            source, p = peer[own[0]], share[own]
            row = sums.setdefault((lang, source), np.zeros((2, len(base)), np.int64))
            # As if no other source used these words.
            for value, times in zip(*np.unique(p, return_counts=True), strict=True):
                row[0] += times * distance(value, base)
            # The index leads from each word to all sources that use it.
            length = counts[term[own]]
            at = np.repeat(starts[term[own]] - np.cumsum(length) + length, length) + np.arange(length.sum())
            p_own, other = np.repeat(p, length), peer[at]
            both = distance(p_own, share[at]) - distance(p_own, base[other])
            both += distance(base[source], base[other]) - distance(base[source], share[at])
            np.add.at(row[1], other, both)
            value = np.where(p > usual[term[own]], distance(p, usual[term[own]]), -1)
            least = np.partition(value, -top)[-top] if len(value) > top else 0
            for i in np.flatnonzero(value >= max(least, 0)):
                yield lang, known.sources[source], rows["term"][int(term[own[i]])].as_py(), int(value[i])

    def handed_on(sums: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (alone, both) in sums.items():
            known = languages[lang]
            # alone counts for both orders of a pair; what both use is met from either side.
            for a, b, values in ((source, None, alone + both), (None, source, alone)):
                size = len(values)
                first = pa.array([known.sources[a]] * size if b is None else known.sources, pa.string())
                second = pa.array(known.sources if b is None else [known.sources[b]] * size, pa.string())
                yield batch_of([lang] * size, first, "pair", second, pa.array(values))
        sums.clear()

    def batch_of(lang, source, part, item, value) -> pa.RecordBatch:
        columns = [pa.array(lang, pa.string()), source, pa.array([part] * len(value), pa.string()), item, value]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])

    def sums_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            typical = []
            for lang in batch["lang"].unique().to_pylist():
                typical += of_language(lang, batch.filter(pc.equal(batch["lang"], lang)), sums)
            if typical:
                lang, source, item, value = zip(*typical, strict=True)
                yield batch_of(lang, pa.array(source, pa.string()), "term", pa.array(item, pa.string()), pa.array(value, pa.int64()))
            if sum(row.size for row in sums.values()) > summed:
                yield from handed_on(sums)
        yield from handed_on(sums)

    return sums_of


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, counted: int = COUNTED, summed: int = SUMMED
) -> DataFrame:
    """Each source's distance to the other sources of a language, and its most typical words.

    Rows of part "pair" name another source, nearest last; those of part "term" name a word
    that the source uses more than the language does, the `top` most telling. Words are runs
    of letters a-z and of characters beyond ASCII. Null texts, languages and sources count as
    empty ones, repeated rows as further documents. A source without frequent words is
    compared by its baseline; in a language without any, all distances are 0. Other columns
    are not read.
    """
    spark = docs.sparkSession
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    docs = docs.select(filled)
    path = f"{new_workspace(spark, 'divergence')}/index"
    term_index(docs, least_documents, counted).write.parquet(path)
    index = spark.read.parquet(path)
    used = index.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source")
    used = used.agg(F.sum("use.n").alias("tokens"), F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0)
    kept = {r.lang: r for r in index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("tokens")).collect()}
    # One row for each source; the result has one for each pair of them.
    found = groups.orderBy("lang", "source").collect()
    languages: dict[str, Language] = {}
    for lang in {r.lang for r in found} & set(kept):
        own = [r for r in found if r.lang == lang]
        languages[lang] = Language(kept[lang].terms, kept[lang].tokens, [r.source for r in own], [r.tokens for r in own])
    parts = index.mapInArrow(compare_sources(languages, top, summed), "lang string, source string, part string, item string, value long")
    parts = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    parts.write.parquet(f"{path}-sums")
    parts = spark.read.parquet(f"{path}-sums")
    # Words that neither source of a pair uses add the distance of their baselines.
    sizes = [(r.lang, r.source, r.terms, known.terms, int(known.baseline[known.place[r.source]])) if (known := languages.get(r.lang)) else (r.lang, r.source, 0, 0, 1) for r in found]
    a = spark.createDataFrame(sizes, "lang string, source string, terms long, all_terms long, base long")
    b = a.select("lang", F.col("source").alias("item"), F.col("terms").alias("item_terms"), F.col("base").alias("item_base"))
    absent = F.expr("(all_terms - terms - item_terms) * ((base - item_base) * (base - item_base) div (base + item_base))")
    pairs = a.join(b, "lang").where("source != item").join(parts.where("part = 'pair'"), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (absent + F.coalesce("value", F.lit(0))).alias("value"))
    typical = ranked(parts.where("part = 'term'")).where(F.col("rank") <= top)
    return ranked(pairs).unionByName(typical)


def document_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distances and typical words of all sources of all documents."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
