"""Main text of web pages: site templates and page furniture are removed.

What a page marks as its article is its own text. Everything else may be text of the page
too, or belong to the site's template: its subtrees are hashed and counted for each host
in Spark, and subtrees that recur on many pages of the host are deleted. Elements that
declare themselves menus, footers, adverts or comments go in any case.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_workspace

#: A subtree is part of the template if at least this many pages of the host have it ...
MIN_PAGES = 5
#: ... and this percentage of them.
MIN_PERCENT = 5

HIDDEN = frozenset("head script style noscript template iframe object svg canvas form button select textarea".split())
FURNITURE = frozenset("nav footer aside menu dialog".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark furniture.
_MARKS = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|masthead|menu|nav(?:bar|igation)?|"
    r"newsletter|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
)
MARKED = re.compile(rf"(?:^|[\s_-]){_MARKS}(?:$|[\s_-])", re.IGNORECASE)
#: In an article a whole name must say so: "related-articles" does, "related-work" may be a chapter.
MARKED_WHOLE = re.compile(
    rf"(?:^|\s){_MARKS}(?:[_-](?:{_MARKS}|area|articles|bar|block|box|buttons?|container|form|icons?|inner|items?|links?|"
    r"list|posts?|section|slot|thread|unit|wrapper))*(?:$|\s)",
    re.IGNORECASE,
)
#: Attributes up to the end of the tag. An unclosed tag or value reaches to the end of the page, as in browsers.
_REST = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))|=)*+(?:>|\Z)"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title)(?=[\s/>]){_REST}.*?(?:</(?P=raw)\s*+>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>{_REST})|<[!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_LABEL = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++)", re.IGNORECASE)


@dataclass
class _Element:
    tag: str
    furniture: bool
    first: int  # number of the first block in it
    parts: list[int]  # hashes of the blocks and subtrees directly in it


def page_blocks(html: str) -> tuple[list[tuple[str, bool]], list[tuple[int, int, int]]]:
    """The visible blocks of text, and the subtrees that may belong to the site's template.

    A block is its text and whether it stands in an article; such blocks are the page's own.
    A subtree is a hash of what it holds outside articles, and its first and last block. A
    block outside articles is the smallest subtree.
    """
    blocks: list[tuple[str, bool]] = []
    subtrees: list[tuple[int, int, int]] = []
    words: list[str] = []
    open_ = [_Element("", False, 0, [])]
    #: How many elements of each tag, and how many pieces of furniture, are open.
    tags: Counter[str] = Counter()
    hidden = 0

    def end_block() -> None:
        text = "" if hidden else " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            own = tags["article"] > 0
            if not own:
                subtrees.append((xxhash.xxh64_intdigest(text) >> 1, len(blocks), len(blocks)))
                open_[-1].parts.append(subtrees[-1][0])
            blocks.append((text, own))

    def close() -> None:
        nonlocal hidden
        element = open_.pop()
        tags[element.tag] -= 1
        hidden -= element.furniture
        parts = element.parts
        if len(parts) > 1 and element.tag not in ("html", "body"):
            packed = element.tag.encode() + b"".join(part.to_bytes(8, "big") for part in parts)
            subtrees.append((xxhash.xxh64_intdigest(packed) >> 1, element.first, len(blocks) - 1))
            parts = [subtrees[-1][0]]
        open_[-1].parts += parts

    at = 0
    for match in _TOKEN.finditer(html):
        words.append(html[at : match.start()])
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag == "br":
            words.append(" " if tag else "")
            continue
        if tag in BLOCKS or tag in HIDDEN:
            end_block()
        if match["end"]:
            if tags[tag]:
                while open_[-1].tag != tag:
                    close()
                close()
            continue
        if tag in BLOCKS and open_[-1].tag == "p":
            close()
        if tag in VOID or match["rest"].endswith("/>") or tag not in BLOCKS and tag not in HIDDEN:
            continue
        inside = tags["article"] or tags["main"]
        marks = MARKED_WHOLE if inside else MARKED
        marked = any(marks.search(label.strip("\"'")) for label in _LABEL.findall(match["rest"]))
        marked = marked and tag not in ("html", "body") and not (inside and tag in HEADINGS)
        furniture = tag in HIDDEN or tag in FURNITURE or tag == "header" and not inside or marked
        open_.append(_Element(tag, furniture, len(blocks), []))
        tags[tag] += 1
        hidden += furniture
    words.append(html[at:])
    end_block()
    while len(open_) > 1:
        close()
    return blocks, subtrees


def text_without(blocks: list[tuple[str, bool]], deleted: list[tuple[int, int]]) -> str:
    """The text of the blocks that are an article's or outside all deleted (first, last) spans."""
    change = [0] * (len(blocks) + 1)
    for first, last in deleted:
        change[first] += 1
        change[last + 1] -= 1
    return "\n".join(text for (text, own), spans in zip(blocks, accumulate(change), strict=False) if own or not spans)


_BLOCKS = "array<struct<text:string,own:boolean>>"
_SUBTREES = "array<struct<subtree:long,first:int,last:int>>"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.struct([("text", pa.string()), ("own", pa.bool_())]))
    trees = pa.list_(pa.struct([("subtree", pa.int64()), ("first", pa.int32()), ("last", pa.int32())]))
    for batch in batches:
        found = [page_blocks(html or "") for html in batch["html"].to_pylist()]
        columns = [pa.array([blocks for blocks, _ in found], texts), pa.array([subtrees for _, subtrees in found], trees)]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], *columns], ["page_id", "url", "blocks", "subtrees"])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [
            text_without([(b["text"], b["own"]) for b in row["blocks"]], [(d["first"], d["last"]) for d in row["deleted"] or []])
            for row in batch.select(["blocks", "deleted"]).to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every row of pages (page_id, url, html).

    Blocks are joined by line feeds. Null html gives an empty text. A url without a host
    counts as a host of its own together with all others of that kind. Repeated rows
    stay.
    """
    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    parsed = source.mapInArrow(_parse, f"page_id long, url string, blocks {_BLOCKS}, subtrees {_SUBTREES}")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    parsed = parsed.withColumn("host", host)
    # Written once, since the counts and the texts both need it.
    path = f"{new_workspace(pages.sparkSession, 'page-text')}/parsed"
    parsed.write.parquet(path)
    parsed = pages.sparkSession.read.schema(parsed.schema).parquet(path)
    # Pages with nothing outside their article have no subtrees in question, but count as pages of the host.
    asked = parsed.where(F.size("subtrees") > 0)
    counts = asked.select("host", F.explode(F.array_distinct("subtrees.subtree")).alias("subtree")).groupBy("host", "subtree").count()
    sizes = parsed.groupBy("host").agg(F.count("*").alias("pages"))
    often = counts.where(f"count >= {MIN_PAGES}").join(sizes, "host").where(f"100 * count >= {MIN_PERCENT} * pages")
    row = asked.select(F.xxhash64("page_id", "url", "blocks").alias("row"), "*")
    deleted = (
        row.select("row", "host", F.inline("subtrees"))
        .join(often.select("host", "subtree"), ["host", "subtree"])
        .groupBy("row")
        .agg(F.collect_set(F.struct("first", "last")).alias("deleted"))
    )
    cleaned = row.join(deleted, "row", "left").select("page_id", "url", "blocks", "deleted")
    whole = parsed.where(F.size("subtrees") == 0).select("page_id", "url", F.array_join("blocks.text", "\n").alias("text"))
    return whole.unionByName(cleaned.mapInArrow(_clean, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    texts = main_texts(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))
