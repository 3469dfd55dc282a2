"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments at places that no token can span. Each segment's token
count is a leaf of a binary tree of sums. An edit re-encodes only the segments that
it touches, with the characters around it that decide where tokens end, and updates
the sums above them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Segments have about this many characters.
SEGMENT_CHARS = 512
#: Segments encoded at once, and documents handled at once; encodings take far more memory than text.
TOGETHER = 200
#: A single space between other characters always begins a token, whatever else the text holds; so does
#: a sign after a letter or digit, which also cuts texts written without spaces.
_CUT = regex.compile(r"(?<=[^\s<|>]) (?=[^\s<|>])|(?<=[\p{L}\p{N}])(?=[^\s\p{L}\p{N}<|>])")
#: Characters on each side of a cut that it depends on.
CONTEXT = 1

TREE = "lengths array<int>, sums array<int>"
EDIT = "struct<at:int,removed:int,added:string>"


@lru_cache(1)
def _tokenizer(tokenizer: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_str(tokenizer)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def segments(text: str) -> list[str]:
    """The text in pieces whose token counts add up to its own."""
    out, start = [], 0
    while len(text) - start > SEGMENT_CHARS and (cut := _CUT.search(text, start + SEGMENT_CHARS)):
        out.append(text[start : cut.start()])
        start = cut.start()
    return [*out, text[start:]]


def counted(tokenizer: str, parts: list[str]) -> list[int]:
    encode, groups = _tokenizer(tokenizer).encode_batch_fast, range(0, len(parts), TOGETHER)
    return [len(e) for at in groups for e in encode(parts[at : at + TOGETHER], add_special_tokens=False)]


def sums_of(leaves: list[int]) -> list[int]:
    """The tree as a heap: node i has children 2i and 2i+1, the root is 1, leaves come last."""
    tree = [0] * len(leaves) + leaves
    for i in range(len(leaves) - 1, 0, -1):
        tree[i] = tree[2 * i] + tree[2 * i + 1]
    return tree


def total(tree: list[int]) -> int:
    return tree[1]


def edited(
    tokenizer: str, text: str, lengths: list[int], tree: list[int], at: int, removed: int, added: str
) -> tuple[str, list[int], list[int], int]:
    """Text, segment lengths, tree and number of re-encoded characters after one edit."""
    at = min(max(at, 0), len(text))
    stop = min(at + max(removed, 0), len(text))
    new = text[:at] + added + text[stop:]
    first, start = 0, 0
    while first < len(lengths) - 1 and start + lengths[first] < at - CONTEXT:
        start += lengths[first]
        first += 1
    last, end = first, start + lengths[first]
    while last < len(lengths) - 1 and end <= stop + CONTEXT:
        last += 1
        end += lengths[last]
    parts = segments(new[start : end + len(new) - len(text)])
    leaves, size = counted(tokenizer, parts), len(lengths)
    lengths = [*lengths[:first], *map(len, parts), *lengths[last + 1 :]]
    if len(lengths) != size:
        return new, lengths, sums_of([*tree[size : size + first], *leaves, *tree[size + last + 1 :]]), sum(map(len, parts))
    tree = list(tree)
    for i, leaf in enumerate(leaves, size + first):
        change = leaf - tree[i]
        while i and change:
            tree[i] += change
            i //= 2
    return new, lengths, tree, sum(map(len, parts))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, TOGETHER) for batch in batches for at in range(0, batch.num_rows, TOGETHER))


def with_trees(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, text, lengths and sums (the segment tree) of every row. A null text is empty."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            parts = [segments(text) for text in batch["text"].to_pylist()]
            leaves = iter(counted(tokenizer, [part for one in parts for part in one]))
            trees = [sums_of([next(leaves) for _ in one]) for one in parts]
            columns = [pa.array(x, pa.list_(pa.int32())) for x in ([list(map(len, one)) for one in parts], trees)]
            rest = [batch[name] for name in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*rest, *columns], [*batch.schema.names, "lengths", "sums"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    extra = [F.col("edits").cast(f"array<{EDIT}>")] if "edits" in docs.columns else []
    rows = docs.select(F.col("doc_id").cast("long"), text, *extra)
    kept = "doc_id long, text string, " + (f"edits array<{EDIT}>, " if extra else "")
    return rows.mapInArrow(build, kept + TREE)


def apply_edits(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's edits in order and bring its tree up to date.

    trees has the columns of with_trees and edits, an array of (at, removed, added) in
    characters; each edit refers to the text as the ones before left it. Null edits and
    null parts change nothing; places outside the text mean its nearest end. Returns
    doc_id, text, lengths, sums, tokens_before, n_tokens and encoded_chars.
    """

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            out = []
            for row in batch.to_pylist():
                text, lengths, tree, encoded = row["text"], row["lengths"], row["sums"], 0
                before = total(tree)
                for edit in filter(None, row["edits"] or []):
                    place = edit["at"] or 0, edit["removed"] or 0, edit["added"] or ""
                    text, lengths, tree, chars = edited(tokenizer, text, lengths, tree, *place)
                    encoded += chars
                out.append((row["doc_id"], text, lengths, tree, before, total(tree), encoded))
            numbers = pa.list_(pa.int32())
            kinds = [pa.int64(), pa.string(), numbers, numbers, pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(kinds)]
            names = ["doc_id", "text", "lengths", "sums", "tokens_before", "n_tokens", "encoded_chars"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return trees.mapInArrow(
        change, f"doc_id long, text string, {TREE}, tokens_before long, n_tokens long, encoded_chars long"
    )
