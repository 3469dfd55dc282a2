"""Byte-level BPE encoding and decoding through a table of distinct words.

Documents are split into words by the tokenizer's own pattern. Each distinct word is
encoded once, in the bucket of the word table that holds it, and its ids are joined
back by position. Decoding joins ids to their pieces and strings the pieces together.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import blocks
from ledgerline.llm.words import hash_slices
from ledgerline.session import new_workspace

#: The split pattern of byte-level BPE.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_text(tokenizer_dir: str | None = None) -> str:
    """The tokenizer file's content, read once on the driver and sent to the tasks."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in pieces: printable bytes stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_table(tokenizer: str) -> pa.Array:
    """The bytes of each id's piece. Its size is the vocabulary's, whatever the corpus."""
    spec, letters = json.loads(tokenizer), byte_letters()
    pieces = {i: bytes(letters[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())


def _lengths(values: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1])


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _binary(lengths: np.ndarray, data: bytes | pa.Buffer, kind: pa.DataType | None = None) -> pa.Array:
    buffers = [None, pa.py_buffer(_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind or pa.binary(), len(lengths), buffers)


def _split(special: list[str], buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    pattern = regex.compile("|".join(map(regex.escape, special)))
    words_of = regex.compile(WORD).findall

    def words(text: str) -> list[str]:
        if not any(token in text for token in special):
            return words_of(text)
        out, at = [], 0
        for match in pattern.finditer(text):
            out += [*words_of(text[at : match.start()]), match[0]]
            at = match.end()
        return out + words_of(text[at:])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.text_blocks(batches):
            counts, parts = [], []
            for at in range(0, table.num_rows, 1000):
                found = [words(text or "") for text in table["text"].slice(at, 1000).to_pylist()]
                counts += map(len, found)
                parts.append(pa.array([w for one in found for w in one], pa.string()).dictionary_encode())
            coded = pa.chunked_array(parts).unify_dictionaries().combine_chunks()
            coded = coded.chunk(0) if isinstance(coded, pa.ChunkedArray) else coded
            distinct, tokens = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy()
            sizes = _lengths(distinct)
            offsets = np.frombuffer(distinct.buffers()[1], np.int32)[: len(distinct)].astype(np.int64)
            data = distinct.buffers()[2] or b""
            held = blocks.buckets_of(hash_slices(data, offsets, sizes), buckets)
            order = np.argsort(held, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            block, distinct = blocks.new_block(), distinct.take(pa.array(order))
            ids = table["doc_id"].combine_chunks()
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            # Numbered by how often they occur, words take little more than a byte each.
            often = np.argsort(-np.bincount(tokens, minlength=len(place)), kind="stable")
            rank = np.empty_like(often)
            rank[often] = np.arange(len(often))
            content = [ids.fill_null(0).to_numpy(), known.astype(np.int8), np.array(counts), rank[tokens], place[often]]
            rows = [("documents", block, -1, [blocks.pack(np.asarray(x)) for x in content])]
            for bucket, span in blocks.runs(held[order]):
                asked = pa.concat_arrays([distinct[span.start : span.stop]])
                body = b"".join(asked.to_pylist())
                rows.append(("words", block, bucket, [blocks.pack(sizes[order][span]), blocks.pack(body)]))
            yield blocks.messages(rows)

    return split


@lru_cache(1)
def _encoder(tokenizer: str) -> Tokenizer:
    """The tokenizer, parsed once in each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_str(tokenizer)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def _encode(tokenizer: str) -> Callable[[pa.Table], pa.Table]:
    def encode(table: pa.Table) -> pa.Table:
        asked = table.to_pylist()
        columns = [_binary(blocks.unpack(r["payload"][0]), blocks.unpack_bytes(r["payload"][1])) for r in asked]
        coded = pa.concat_arrays(columns).dictionary_encode()
        encoder = _encoder(tokenizer)
        distinct = coded.dictionary.cast(pa.string()).to_pylist()
        ids = []
        for at in range(0, len(distinct), 10_000):
            ids += [e.ids for e in encoder.encode_batch(distinct[at : at + 10_000], add_special_tokens=False)]
        ids, at, rows = pa.array(ids, pa.list_(pa.int32())), 0, []
        for row, words in zip(asked, columns, strict=True):
            found = ids.take(coded.indices.slice(at, len(words)))
            at += len(words)
            payload = [blocks.pack(_lengths(found)), blocks.pack(found.flatten().to_numpy())]
            rows.append(("ids", row["block"], row["bucket"], payload))
        return pa.Table.from_batches([blocks.messages(rows)])

    return encode


def _join(pieces: pa.Array) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def join(table: pa.Table, found: pa.Table) -> pa.Table:
        ((ids, known, counts, ranks, places),) = (map(blocks.unpack, p) for p in blocks.sorted_rows(table, "documents"))
        tokens = places[ranks]
        answers = [[blocks.unpack(x) for x in p] for p in blocks.sorted_rows(found, "ids")]
        lengths, values = (np.concatenate([a[i] for a in answers] or [np.zeros(0, int)]) for i in (0, 1))
        values = pa.array(values, pa.int32())
        by_word = pa.ListArray.from_arrays(pa.array(_offsets(lengths)), values)
        spelt = pieces.take(values)
        ends = _offsets(_lengths(spelt))[_offsets(lengths)]
        decoded = _binary(np.diff(ends), spelt.buffers()[2] or b"")
        # Ids and pieces of the words, by position; documents are runs of words.
        words = _offsets(counts)
        text, encoded = decoded.take(pa.array(tokens)), by_word.take(pa.array(tokens))
        text_ends, id_ends = _offsets(_lengths(text))[words], _offsets(_lengths(encoded))[words]
        return pa.table(
            {
                "doc_id": pa.array(ids, pa.int64(), mask=known == 0),
                "ids": pa.ListArray.from_arrays(pa.array(id_ends), encoded.flatten()),
                "decoded": _binary(np.diff(text_ends), text.buffers()[2] or b"", pa.string()),
            }
        )

    return join


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of each whole text, and the text that decoding them gives.

    One row per input row: doc_id, ids, decoded. A null text counts as empty and has
    no ids. A special token's string in a text becomes that token, as in the
    tokenizers library. Repeated rows and null ids stay; other columns are ignored.
    """
    spark = docs.sparkSession
    special = [token["content"] for token in json.loads(tokenizer)["added_tokens"]]
    work = new_workspace(spark, "bpe")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    split = _written_by_block(source.mapInArrow(_split(special, blocks.bucket_count(spark)), blocks.MESSAGE), f"{work}/split")
    answers = blocks.by_bucket(split.where("part = 'words'"), _encode(tokenizer))
    documents = split.where("part = 'documents'").groupBy("block")
    return documents.cogroup(answers.groupBy("block")).applyInArrow(
        _join(piece_table(tokenizer)), "doc_id long, ids array<int>, decoded string"
    )


def _written_by_block(messages: DataFrame, path: str) -> DataFrame:
    """Write messages in buckets by block, so that the answers come to them and they are not shuffled.

    Only a table can say that it lies in buckets. It leaves the catalog at once; its files stay.
    """
    spark, name = messages.sparkSession, f"bpe_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = messages.write.format("parquet").bucketBy(buckets, "block").option("compression", "uncompressed")
    writer.option("path", path).saveAsTable(name)
    written = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return written


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_documents(docs, tokenizer_text()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
