"""Benchmark questions in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders. Windows of eight words of the
resulting templates are hash-joined between documents and benchmark. Where enough of an
item, or a long run of its words, lies in a document in the item's order, the values
behind the placeholders are compared: a value of the item must stand for one value
throughout. Items with stretches of little but placeholders are also searched by their
own words, and short items by shorter windows, so that a changed word does not hide them.
Only Spark's own functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.quality import let
from ledgerline.session import new_workspace

WINDOW_WORDS = 8
#: Windows with fewer plain words than this say too little of an item.
PLAIN_WORDS = 4
#: An item counts as leaked if this percentage of its windows is found.
MIN_FOUND_PERCENT = 50
#: So many consecutive words of an item are a leak whatever their share of it; 13 is customary.
LONG_RUN_WORDS = 13
#: How an item is searched: by its template, in shorter windows of that within one copy, or by its own words.
TEMPLATE, SHORTER, VERBATIM = "template", "shorter", "verbatim"

UNITS = "mm cm m km in ft mi mg g kg lb oz ml l s min h hours days years usd eur percent"
NUMBER, NAME, UNIT = "<n>", "<p>", "<u>"


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def template(text: Column) -> Column:
    """The text in lower case with placeholders; it has as many words as the text.

    A name is a capitalised word that begins no sentence. A unit follows a number.
    """
    text = F.regexp_replace(text, r"(?<=[\p{L},;] )\p{Lu}\p{Ll}+", NAME)
    text = F.regexp_replace(text, r"[0-9]+(?:[.,:/][0-9]+)*", NUMBER)
    return F.regexp_replace(F.lower(text), f"(?<={NUMBER} )(?:{'|'.join(UNITS.split())})\\b", UNIT)


def _compared(text: Column, kind: str) -> Column:
    return words_of(F.lower(text) if kind == VERBATIM else template(text))


def _windows(table: DataFrame, key: str, size: int, kind: str) -> DataFrame:
    """One row for each window: key, place of its first word, hash."""

    def of_words(words: Column) -> Column:
        last = F.size(words) - size
        hashed = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), hashed))

    windows = let(_compared(F.col("text"), kind), of_words)
    return table.select(key, F.posexplode(windows).alias("place", "window"))


def _telling(items: DataFrame, size: int, kind: str) -> DataFrame:
    """The benchmark's windows with enough plain words; verbatim, all windows."""
    windows = _windows(items, "item_id", size, kind)
    if kind == VERBATIM:
        return windows

    def plain(words: Column, i: Column) -> Column:
        return F.size(F.filter(F.slice(words, i + 1, size), lambda w: ~w.rlike("<[npu]>")))

    counts = let(_compared(F.col("text"), kind), lambda w: F.transform(w, lambda _, i: plain(w, i)))
    enough = items.select("item_id", F.posexplode(counts).alias("place", "plain"))
    least = min(PLAIN_WORDS, size)
    return windows.join(enough.where(f"plain >= {least}").drop("plain"), ["item_id", "place"])


def _runs(places: Column, size: Column) -> Column:
    """The runs of words (first, stop) that windows at these ascending places cover."""

    def add(runs: Column, place: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(last["first"].alias("first"), (place + size).alias("stop"))
        new = F.struct(place.alias("first"), (place + size).alias("stop"))
        return F.when(last["stop"] >= place, F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(longer))).otherwise(
            F.concat(runs, F.array(new))
        )

    return F.aggregate(places, F.array().cast("array<struct<first:int,stop:int>>"), add)


def _n_words(runs: Column) -> Column:
    """How many different words of the item lie in the runs."""
    return F.size(F.array_distinct(F.flatten(F.transform(runs, lambda r: F.sequence(r["first"], r["stop"] - 1)))))


def _consistent(pairs: Column) -> Column:
    return F.size(F.array_distinct(F.transform(pairs, lambda p: p["old"]))) == F.size(pairs)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns doc_id, item_id, found_percent (of the item's windows, as if all words found
    lay in one run) and changed (whether other values stand in the item's placeholders).
    The percentage can be low where a long run was found. Items shorter than a window are
    compared as a single window. Null and empty texts leak nothing, nor do rows without
    an id. Rows that share an id count as one document. Other columns are ignored.
    """
    spark, work = docs.sparkSession, new_workspace(docs.sparkSession, "decontamination")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    items = benchmark.select("item_id", F.col("text").cast("string")).where("item_id IS NOT NULL").distinct()
    counted = items.withColumn("words", F.size(words_of(F.col("text")))).where("words > 0")
    sized = counted.withColumn("size", F.least("words", F.lit(WINDOW_WORDS)))
    # Windows of less than half an item fit on one side at least of any changed word, and mostly on both.
    halves = counted.where(f"words BETWEEN {WINDOW_WORDS + 1} AND {2 * WINDOW_WORDS}").withColumn("size", F.expr("(words - 1) div 2").cast("int"))
    tables: list[DataFrame] = []
    hits = None

    def search(chosen: DataFrame, kind: str) -> None:
        """At most WINDOW_WORDS sizes, of which all but the first belong to short items."""
        nonlocal hits
        for (size,) in sorted(chosen.select("size").distinct().collect(), reverse=True):
            path = f"{work}/{kind}-{size}"
            windows = _telling(chosen.where(f"size = {size}"), size, kind)
            windows.withColumns({"size": F.lit(size), "kind": F.lit(kind)}).write.parquet(path)
            # Read back, the table's true size is known, and Spark broadcasts it only if it is small.
            tables.append(spark.read.parquet(path))
            found = _windows(docs, "doc_id", size, kind).withColumnRenamed("place", "at").join(tables[-1], "window")
            hits = found if hits is None else hits.unionByName(found)

    def wholes() -> DataFrame:
        """What can be found of each item: its windows' places and the number of words in them."""
        every = reduce(DataFrame.unionByName, tables).groupBy("item_id", "kind", "size")
        places = every.agg(F.sort_array(F.collect_set("place")).alias("own_places"))
        return places.withColumn("own_words", _n_words(_runs(F.col("own_places"), F.col("size"))))

    search(sized, TEMPLATE)
    if hits is None:
        return docs.select("doc_id", F.lit(0).alias("item_id"), F.lit(0.0).alias("found_percent"), F.lit(False).alias("changed")).where("false")
    covered = wholes().select("item_id", "own_words")
    search(sized.join(covered, "item_id", "left").where("coalesce(own_words, 0) < words"), VERBATIM)
    search(halves, SHORTER)
    hits.select("doc_id", "item_id", "at", "place", "size", "kind").write.parquet(f"{work}/hits")
    hits = spark.read.parquet(f"{work}/hits")

    # Windows of one copy of an item lie at one distance from the item's own places.
    copies = hits.withColumn("shift", F.col("at") - F.col("place"))
    involved = copies.select("doc_id").distinct()
    raw = docs.join(involved, "doc_id").select("doc_id", words_of(F.col("text")).alias("doc_words"))
    own = items.select("item_id", words_of(F.col("text")).alias("item_words"), words_of(template(F.col("text"))).alias("slots"))
    spans = copies.groupBy("doc_id", "item_id", "kind", "size", "shift").agg(F.sort_array(F.collect_set("place")).alias("places"))
    spans = spans.select("doc_id", "item_id", "kind", "size", "shift", _runs(F.col("places"), F.col("size")).alias("runs"))
    value = lambda words, i: F.lower(F.regexp_replace(F.get(words, i), r"[.,;:!?]+$", ""))

    def pairs(run: Column) -> Column:
        places = F.filter(F.sequence(run["first"], run["stop"] - 1), lambda i: F.get(F.col("slots"), i).rlike("<[npu]>"))
        both = lambda i: F.struct(value(F.col("item_words"), i).alias("old"), value(F.col("doc_words"), i + F.col("shift")).alias("new"))
        return F.array_distinct(F.transform(places, both))

    judged = spans.join(own, "item_id").join(raw, "doc_id").select(
        "doc_id", "item_id", "kind", "size", "shift",
        F.transform("runs", lambda r: F.struct(r["first"].alias("first"), r["stop"].alias("stop"), pairs(r).alias("pairs"))).alias("runs"),
    )
    long = lambda r: r["stop"] - r["first"] >= LONG_RUN_WORDS
    # Where the copy as a whole is not consistent, a long run of it can still be.
    sound = F.when(_consistent(F.array_distinct(F.flatten("runs.pairs"))), F.col("runs")).otherwise(
        F.filter("runs", lambda r: long(r) & _consistent(r["pairs"]))
    )
    found = judged.withColumn("runs", sound).where("size(runs) > 0").select(
        "doc_id", "item_id", "kind", "size",
        F.when(F.col("kind") == SHORTER, F.col("shift")).alias("copy"),
        F.transform("runs", lambda r: F.struct(r["first"].alias("first"), r["stop"].alias("stop"))).alias("runs"),
        F.exists(F.flatten("runs.pairs"), lambda p: p["old"] != p["new"]).alias("changed"),
    )
    found = found.groupBy("doc_id", "item_id", "kind", "size", "copy").agg(F.flatten(F.collect_set("runs")).alias("runs"), F.bool_or("changed").alias("changed"))
    inside = lambda place: F.exists("runs", lambda r: (r["first"] <= place) & (place + F.col("size") <= r["stop"]))
    of_windows = F.size(F.filter("own_places", inside)) / F.size("own_places")
    of_words = (_n_words(F.col("runs")) - F.col("size") + 1) / (F.col("own_words") - F.col("size") + 1)
    percent = found.join(wholes(), ["item_id", "kind", "size"]).select(
        "doc_id", "item_id", "changed", (100 * F.greatest(of_windows, of_words)).alias("found_percent"), F.exists("runs", long).alias("long")
    )
    return (
        percent.where(f"found_percent >= {MIN_FOUND_PERCENT} OR long")
        .groupBy("doc_id", "item_id")
        .agg(F.max("found_percent").alias("found_percent"), F.bool_or("changed").alias("changed"))
    )


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
