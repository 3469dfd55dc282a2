"""Line-first text cleaning with Spark's own functions.

Each line is judged by its punctuation, as navigation, and as boilerplate.
Lines that fail are removed. A document is rejected if it is too short or repetitive
to begin with, or if cleaning takes too much of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

#: Marks that are rare in prose; a line with more than a tenth of them fails.
ODD_MARKS = "#*$%&|<>{}[]\\~^=_!"
#: Marks between the entries of menus and breadcrumbs.
SEPARATORS = "|»›•·"
MENU_ENTRY_CHARS = 25
#: A line that is such an entry, next to others, belongs to a menu with one entry a line.
MENU_ENTRY = r"^\p{Lu}[\p{L}\p{N}&'’-]*(?: [\p{L}\p{N}&'’-]+){0,2}\s*$"
MENU_ENTRIES = 3
#: Notices in lower case. A line goes if they fill at least half of it, so that prose may hold the same words.
NOTICES = (
    r"all rights reserved",
    r"(?:copyright )?(?:©|\(c\))[^.!?]*",
    r"copyright \d{4}[^.!?]*",
    r"(?:this \w+ is )?(?:licensed|released|distributed) under (?:[^ ]+ ){0,6}(?:licen[sc]e|cc[- ]by[^ ]*)(?:,? (?:version )?[\d.]+)?",
    r"privacy policy",
    r"terms of (?:use|service)",
    r"(?:we use|this (?:web)?site uses|accept(?: all)?) cookies(?: (?:to|for) [^.!?]*)?",
    r"(?:please )?enable javascript(?: (?:to|in) [^.!?]*)?",
    r"skip to (?:main )?content",
    r"(?:subscribe to|sign up for) our [^.!?]*",
    r"powered by",
    r"share this(?: (?:article|page|post|story))?",
)
NOTICE_CHARS = 300
#: A line of this many characters without any sentence mark is a list of words, not prose ...
SENTENCE_MARKS = ".,;:!?…。、？！؟،।།။។።։"
UNPUNCTUATED_CHARS = 400
#: ... unless its script has no such marks.
UNMARKED_SCRIPTS = r"[\p{IsThai}\p{IsLao}]"

#: Bits of a window's sort key that hold its position.
_PLACE_BITS = 28


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once, also where inner functions refer to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def count_of(text: Column, characters: str) -> Column:
    return F.regexp_count(text, F.lit("[" + re.sub(r"([\[\]\\^-])", r"\\\1", characters) + "]"))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")


def word_characters(text: Column) -> Column:
    return F.length(F.array_join(words_of(text), ""))


def line_passes(line: Column) -> Column:
    """Whether a line is text of the document, judged by itself. Empty lines pass."""
    length, separators = F.length(line), count_of(line, SEPARATORS)
    marks = count_of(line, ODD_MARKS)
    unusual = (marks > 2) & (marks * 10 > length)
    unpunctuated = (length > UNPUNCTUATED_CHARS) & (count_of(line, SENTENCE_MARKS) == 0) & ~line.rlike(UNMARKED_SCRIPTS)
    menu = (separators > 2) & (separators * MENU_ENTRY_CHARS > length)
    others = F.regexp_replace(F.lower(line), "|".join(NOTICES), "")
    notice = (length > 0) & (length <= NOTICE_CHARS) & (2 * F.length(others) <= length)
    return ~(unusual | menu | notice | unpunctuated)


def text_lines(lines: Column) -> Column:
    """The lines that are text: those that pass alone and are not in a run of menu entries."""
    entry = lambda line: (F.length(line) <= MENU_ENTRY_CHARS) & line.rlike(MENU_ENTRY)

    def in_run(entries: Column, i: Column) -> Column:
        at = lambda k: F.coalesce(F.get(entries, i + k), F.lit(False))
        starts = range(1 - MENU_ENTRIES, 1)
        return reduce(Column.__or__, (reduce(Column.__and__, (at(k + j) for j in range(MENU_ENTRIES))) for k in starts))

    return let(F.transform(lines, entry), lambda entries: F.filter(lines, lambda line, i: ~in_run(entries, i) & line_passes(line)))


def _repeated(values: Column, key: Callable[[Column], Column]) -> Column:
    """Of ascending values, those whose key equals a neighbour's."""
    same = lambda x, y: F.coalesce(key(x) == key(y), F.lit(False))
    return let(values, lambda all_: F.filter(all_, lambda x, i: same(x, F.get(all_, i + 1)) | same(x, F.get(all_, i - 1))))


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur more than once, the first occurrence included.

    Most texts have none. Else windows are first sorted by a number made of part of their hash and their
    position, which is fast; what looks repeated is then compared by the whole hash.
    """

    def of_hashes(hashes: Column) -> Column:
        mask = F.lit((1 << _PLACE_BITS) - 1)
        sortable = F.transform(hashes, lambda h, i: F.shiftleft(h, _PLACE_BITS).bitwiseOR(i.cast("long")))
        likely = _repeated(F.sort_array(sortable), lambda x: F.shiftright(x, _PLACE_BITS))
        place = lambda x: x.bitwiseAND(mask).cast("int")
        exact = F.sort_array(F.transform(likely, lambda x: F.struct(F.get(hashes, place(x)).alias("h"), place(x).alias("p"))))
        covered = F.transform(_repeated(exact, lambda x: x["h"]), lambda x: F.array(x["p"], x["p"] + 1, x["p"] + 2))
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(none, 0).otherwise(F.size(F.array_distinct(F.flatten(covered))))

    def of_words(words: Column) -> Column:
        window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), window)
        return F.when(F.size(words) < 4, 0).otherwise(let(hashes, of_hashes))

    return let(words, of_words)


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every input row with its columns in `doc` and the judgement in further columns.

    A null text has no words and is rejected. Rows stay apart, repeated ones too. The
    judgement is made by a generator, so that Spark makes it once for each row, however
    many of its columns are used or filtered.
    """

    def of_lines(lines: Column, whole: Column) -> Column:
        full = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        passed = F.array_join(text_lines(lines), "\n")
        numbers = let(
            words_of(whole),
            lambda words: F.struct(F.size(words).alias("words"), repeated_words(words).alias("repeated")),
        )
        return F.struct(
            numbers.alias("numbers"),
            word_characters(whole).alias("word_chars"),
            count_of(whole, SYMBOLS).alias("n_symbols"),
            let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            passed.alias("cleaned"),
        )

    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    judgement = let(whole, lambda whole: let(F.split(whole, "\n"), lambda lines: of_lines(lines, whole)))
    found = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), F.inline(F.array(judgement)))
    words, repeated = F.col("numbers.words").cast("long"), F.col("numbers.repeated").cast("long")
    left = word_characters(F.col("cleaned"))
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)
    return found.select(
        "doc",
        words.alias("n_words"),
        *(F.col(name).cast("long").alias(name) for name in ("word_chars", "n_symbols", "n_dup_lines")),
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (100 * (F.col("word_chars") - left) <= MAX_LOST_PERCENT * F.col("word_chars"))).alias("kept"),
        "cleaned",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
