"""Language identification by averaged hashed subword embeddings and a linear softmax.

Every run of two to four bytes has a hashed embedding; a text is the average of its
runs' embeddings, and a linear layer turns it into scores for the languages. Embeddings
and layer are trained together by stochastic gradient descent. Scores are
calibrated on texts held back from training, and unsure predictions are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN_BYTES = (2, 3, 4)
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 4
LEARNING_RATE = 2.0
#: Distinct texts of each language to learn from, drawn by a hash of the text. The classifier needs
#: no more, however large the corpus.
LANGUAGE_TEXTS = 750
#: Predictions with a calibrated probability below this are not accepted.
LEAST_SURE = 0.5
UNKNOWN = "und"


def hashed_runs(text: str) -> np.ndarray:
    """The buckets of all byte runs of the whole text, in lower case."""
    data = np.frombuffer(b" " + text.lower().encode() + b"   ", np.uint8).astype(np.uint32)
    code, out = data[:-1] | data[1:] << 8, []
    for n in RUN_BYTES:
        if n > 2:
            code = code[:-1] | data[n - 1 :] << (8 * (n - 1))
        mixed = (code ^ np.uint32(n)) * np.uint32(2654435761)
        out.append((mixed ^ (mixed << np.uint32(13))) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(out)


#: What is learnt from a text: the buckets of its runs, their shares, and its language.
Example = tuple[np.ndarray, np.ndarray, str]


@dataclass
class Classifier:
    languages: list[str]
    scores: np.ndarray  # of each bucket for each language: its embedding times the linear layer

    def probabilities(self, text: str) -> np.ndarray:
        return softmax(self.scores[hashed_runs(text)].mean(axis=0))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def counted_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text's runs, and each one's share of them."""
    buckets, counts = np.unique(hashed_runs(text), return_counts=True)
    return buckets, (counts / counts.sum()).astype(np.float32)


def train(rows: list[Example]) -> Classifier:
    """Fit on examples; a fifth of them sets the temperature."""
    languages = sorted({language for _, _, language in rows})
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    counted = [(buckets, share, languages.index(language)) for buckets, share, language in rows]
    held, used = (counted[::5], [x for i, x in enumerate(counted) if i % 5]) if len(counted) > 50 else (counted, counted)
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(used)):
            buckets, share, language = used[i]
            mean = share @ embeddings[buckets]
            error = softmax(mean @ layer)
            error[language] -= 1
            step = layer @ error
            layer -= rate * np.outer(mean, error)
            embeddings[buckets] -= rate * 10 * share[:, None] * step
    scores = embeddings @ layer
    raw = [(share @ scores[buckets], language) for buckets, share, language in held]
    loss = lambda t: -sum(np.log(softmax(x * t)[language] + 1e-12) for x, language in raw)
    return Classifier(languages, (scores * min(2.0 ** np.arange(-4, 5), key=loss)).astype(np.float32))


def training_rows(docs: DataFrame, learn: str, texts: int = LANGUAGE_TEXTS) -> list[Example]:
    """A bounded sample of the labelled rows where `learn` is true, the same number for each language.

    Copies count once, so they neither fill the sample nor keep a rare language out.
    Texts are hashed whole, in tasks; only the shares of their runs are returned.
    """
    labelled = docs.where(learn).where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("lang", "text", F.xxhash64("text").alias("order"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    # Each task sends on only the first few hashes of a language.
    first = labelled.select("lang", "order").distinct().withColumn("place", place).where(F.col("place") <= texts)
    bounds = {r["lang"]: r["bound"] for r in first.groupBy("lang").agg(F.max("order").alias("bound")).collect()}
    if not bounds:
        return []
    bound = F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in batches:
            rows = []
            for language, text, order in zip(*(batch[c].to_pylist() for c in ("lang", "text", "order")), strict=True):
                if (language, order) not in done:
                    done.add((language, order))
                    buckets, share = counted_runs(text)
                    rows.append((language, order, buckets.astype(np.uint16).tobytes(), share.tobytes()))
            if rows:
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary(), pa.binary()), strict=True)], ["lang", "order", "buckets", "share"])

    chosen = labelled.where(F.col("order") <= bound[F.col("lang")])
    counted = chosen.mapInArrow(count, "lang string, order long, buckets binary, share binary").dropDuplicates(["lang", "order"])
    rows = sorted(counted.collect(), key=lambda r: (r["order"], r["lang"]))
    return [(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["share"], np.float32), r["lang"]) for r in rows]


def identified(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every row, from its whole text alone.

    A text that is null or has no letter is `und` with score 0; so is every text where
    nothing could be learnt. accepted is false for these and for unsure predictions.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch["letters"].to_pylist():
                if text is None or classifier is None:
                    found.append((UNKNOWN, 0.0))
                    continue
                probabilities = classifier.probabilities(text)
                found.append((classifier.languages[probabilities.argmax()], float(probabilities.max())))
            names, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
            sure = pa.array([score >= LEAST_SURE for _, score in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names, scores, sure], ["doc_id", "lang_pred", "score", "accepted"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), F.when(text.rlike(r"\p{L}"), text).alias("letters"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fold = "coalesce(crc32(cast(doc_id AS string)) % 3 = 1, false)"
    rows = training_rows(docs, f"NOT {fold}")
    found = identified(docs, train(rows) if rows else None)
    return found.select("doc_id", F.expr(fold).alias("held_out"), "lang_pred", "score", "accepted")
