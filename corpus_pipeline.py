"""From raw documents to token ids: clean, deduplicate, decontaminate, pseudonymise, encode.

Every stage takes (spark, docs, sf_dir) and returns the documents that go on, with the
columns of the documents table; the last returns their token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, near_duplicates, pseudonyms, quality
from ledgerline.session import new_workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_text(rows: DataFrame, columns: list[str], text: str) -> DataFrame:
    """The documents' columns out of `doc`, with another text and its length."""
    changed = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in columns))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are not text, and documents that are poor or lose too much."""
    return _with_text(quality.judged(docs).where("kept"), docs.columns, "cleaned")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold questions of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaked = decontamination.leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    changed = pseudonyms.with_pseudonyms(docs, pseudonyms.session_key(spark))
    return _with_text(changed, docs.columns, "doc.text")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id and ids."""
    return bpe.encode_documents(docs, bpe.tokenizer_text()).select("doc_id", "ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("pseudonyms", pseudonymise),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read by the next stage."""
    work = new_workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
