"""Language-model scores from a Katz backoff model of word triples.

Counts of words, word pairs and word triples are gathered over all training documents
and kept in tables partitioned by bucket. Good-Turing discounts take probability from
rare events; what a context loses is shared among the words never seen after it, so that
each context's probabilities sum to one exactly. A token is scored by its triple if that
was seen, else by the backoff weight of the two words before it times its probability
after one word. That backs off in the same way to the word's own probability, where one
class stands for all unknown words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import blocks
from ledgerline.llm.words import in_slices, mixed, word_keys
from ledgerline.session import new_workspace
from ledgerline.sources.fs import Storage

#: Counts up to this one are discounted, as in Katz's paper.
DISCOUNTED = 5
#: What more frequent events keep, so that every context leaves something to unseen words.
FREQUENT_KEEP = 0.999
#: Keys of the two marks that no text can hold: the end of a text, and its start as a context of one or two words.
END = np.uint64(0xFFFFFFFFFFFFFFFF)
START = -1
#: A context with more training tokens than this is split over several buckets ...
HOT_TOKENS = 1_000_000
#: ... but never more than this many contexts, so that their sums fit in the driver and every task.
HOT_CONTEXTS = 100_000
#: The longer models, each backing off to the one before.
PARTS = ("pairs", "triples")


def discounts(of_count: dict[int, int]) -> np.ndarray:
    """Share of its count that an event seen r times keeps, for r from 1 to DISCOUNTED.

    The first entry holds for all events seen more often. of_count holds how many events were seen r times. Where a small corpus gives no
    usable Good-Turing estimate, the event loses half a count instead.
    """
    n = [of_count.get(r, 0) for r in range(DISCOUNTED + 2)]
    spare = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    kept = np.full(DISCOUNTED + 1, FREQUENT_KEEP)
    for r in range(1, DISCOUNTED + 1):
        turing = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        share = (turing - spare) / (1 - spare) if spare < 1 else 0.0
        kept[r] = share if 0 < share < 1 else (r - 0.5) / r
    return kept


def freed(rare: np.ndarray, total: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Share of all tokens that discounting frees; rare holds the events seen 1, 2, ... times."""
    times = np.arange(1, DISCOUNTED + 1)
    frequent = total - rare @ times
    return (rare @ (times * (1 - kept[1:])) + frequent * (1 - kept[0])) / np.maximum(total, 1)


def shared(counts: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """What the counts are worth after discounting."""
    return kept[np.where(counts <= DISCOUNTED, counts, 0)] * counts


@dataclass
class Words:
    """What every task knows of the single-word model, and of the longer ones counted so far."""

    tokens: int
    distinct: int
    texts: int
    kept: np.ndarray
    unknown: float
    hot_tokens: int
    #: For pairs, then triples: the discounts, and what the contexts spread over several buckets lack.
    longer: list[tuple[np.ndarray, dict[int, np.ndarray]]] = field(default_factory=list)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, shared(counts, self.kept) / max(self.tokens, 1), self.unknown)

    def parts(self, counts: np.ndarray) -> np.ndarray:
        """Over how many buckets the words after each context are spread."""
        return 1 + counts // max(self.hot_tokens, self.tokens // HOT_CONTEXTS)


def pair_keys(firsts: np.ndarray, place: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """One key for each pair of word numbers, the first of which is at this place in firsts.

    The numbers stand side by side. Pairs with a number too large for that, beyond two
    billion distinct words, get a 63-bit hash, and the sign keeps them apart from the rest.
    """
    keys = (firsts << 32)[place] + lasts
    if firsts.max(initial=0) >> 31 or lasts.max(initial=0) >> 32:
        large = (firsts[place] >> 31 > 0) | (lasts >> 32 > 0)
        hashed = mixed(mixed(firsts[place[large]].astype(np.uint64)) + lasts[large].astype(np.uint64))
        keys[large] = (hashed | np.uint64(1 << 63)).view(np.int64)
    return keys


def _count_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(counts[counts <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)


def _by_count(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the counts, greatest first, and the rank of each place in that order."""
    ranked = np.argsort(-counts, kind="stable")
    ranks = np.empty_like(ranked)
    ranks[ranked] = np.arange(len(ranked))
    return ranked, ranks


def distinct_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and the place of each value among them.

    As numpy's unique has it, but in less memory: a block has millions of tokens.
    """
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    values = values[new]
    places = np.empty(len(order), np.int32)
    places[order] = np.cumsum(new, dtype=np.int32)
    places -= 1
    return values, places


def _token_keys(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all tokens of the texts in order, and each text's number of tokens."""
    found = []
    for batch in in_slices(texts.to_batches()):
        keys, counts = word_keys(batch["text"])
        found.append((np.insert(np.minimum(keys, END - np.uint64(1)), np.cumsum(counts), END), counts + 1))
    keys, lengths = map(np.concatenate, zip(*found, strict=True))
    return keys, lengths


def _documents(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.text_blocks(batches):
            keys, lengths = _token_keys(table.select(["text"]))
            learnt = table["learn"].to_numpy()
            distinct, tokens = distinct_places(keys)
            del keys
            seen = np.bincount(tokens[np.repeat(learnt, lengths)], minlength=len(distinct))
            ids = table["doc_id"].combine_chunks()
            known = ids.is_valid().to_numpy(zero_copy_only=False)
            # Tokens name their words by rank: most ranks are small, so they take less space than places.
            ranked, ranks = _by_count(np.bincount(tokens, minlength=len(distinct)))
            content = [ids.fill_null(0).to_numpy(), known.astype(np.int8), learnt.astype(np.int8), lengths, ranked, ranks.astype(np.int32)[tokens]]
            block = blocks.new_block()
            rows = [("documents", block, -1, [blocks.pack(x) for x in content])]
            for bucket, span in blocks.runs(blocks.buckets_of(distinct, buckets)):
                rows.append(("words", block, bucket, [blocks.pack(distinct[span]), blocks.pack(seen[span])]))
            yield blocks.messages(rows)

    return split


def _count_words(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Add up a bucket's words, number them, and tell each block their numbers and counts."""

    def count(table: pa.Table) -> pa.Table:
        asked = [(r["block"], r["bucket"], *map(blocks.unpack, r["payload"])) for r in table.to_pylist()]
        keys, place = np.unique(np.concatenate([a[2].astype(np.uint64) for a in asked]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([a[3] for a in asked]), len(keys)).astype(np.int64)
        # Frequent words get small numbers, which take less space; no two buckets share one.
        bucket, at, rows = asked[0][1], 0, []
        numbers = _by_count(counts)[1] * buckets + bucket
        for block, _, own, _ in asked:
            mine = place[at : at + len(own)]
            at += len(own)
            rows.append(("answers", block, bucket, [blocks.pack(numbers[mine]), blocks.pack(counts[mine])]))
        seen = counts > 0
        sums = np.concatenate([[counts.sum(), seen.sum(), counts[keys == END].sum()], _count_of_counts(counts)])
        rows.append(("sums", -1, bucket, [blocks.pack(sums)]))
        rows.append(("table", -1, bucket, [blocks.pack(keys[seen]), blocks.pack(numbers[seen]), blocks.pack(counts[seen])]))
        return pa.Table.from_batches([blocks.messages(rows)])

    return count


@dataclass
class Grams:
    """The distinct word pairs or triples of a block, in the order they are asked for."""

    of_token: np.ndarray  # each token's pair or triple, which ends with it
    #: Of each context: its key, training tokens after it, and those after it without its first word.
    contexts: tuple[np.ndarray, np.ndarray, np.ndarray]
    before: np.ndarray  # the place of its context among these
    word: np.ndarray  # the last word's number
    shorter: np.ndarray  # the place of the same without its first word, among the block's words or pairs
    seen: np.ndarray  # its training tokens here
    held: np.ndarray  # whether an unlearnt text has it
    bucket: np.ndarray

    @classmethod
    def read(
        cls,
        last: np.ndarray,
        contexts: tuple[np.ndarray, np.ndarray, np.ndarray],
        tokens: np.ndarray,
        numbers: np.ndarray,
        starts: np.ndarray,
        train: np.ndarray,
        words: Words,
        buckets: int,
    ) -> Grams:
        """From what ends with each token in the next shorter model, and its word, a place in numbers.

        The first context is the start of a text, the others end with the token before. A block
        has millions of tokens, so what is kept of each is narrow, and the rest goes early.
        """

        def codes() -> np.ndarray:
            # A block can have more pairs times words than 32 bits hold.
            before = np.roll(last, 1).astype(np.int64)
            before += 1
            before[starts] = 0
            before *= len(numbers)
            before += tokens
            return before

        distinct, gram = distinct_places(codes())
        before, word = (distinct // len(numbers)).astype(np.int32), numbers[distinct % len(numbers)]
        del distinct
        seen = np.bincount(gram[train], minlength=len(before)).astype(np.int32)
        spread = (word % words.parts(contexts[1])[before]).astype(np.uint64) << np.uint64(44)
        spread += contexts[0].astype(np.uint64)[before]
        bucket = blocks.buckets_of(mixed(spread), buckets).astype(np.int32)
        del spread
        # Contexts that end with the same word stand together: that word and its count then take next to no space.
        place = (contexts[0] & 0xFFFFFFFF)[before]
        place += bucket.astype(np.int64) << 32
        order = np.argsort(place, kind="stable")
        # One after the other, so that each gives way to its own copy.
        before = before[order]
        word = word[order]
        seen = seen[order]
        bucket = bucket[order]
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order), dtype=np.int32)
        gram = place[gram]
        del order, place
        shorter, held = np.empty(len(before), np.int32), np.zeros(len(before), bool)
        shorter[gram] = last
        held[gram[~train]] = True
        return cls(gram, contexts, before, word, shorter, seen, held, bucket)

    def heads(self) -> np.ndarray:
        """Whether each is the first of its context within its bucket."""
        return (np.diff(self.before, prepend=-1) != 0) | (np.diff(self.bucket, prepend=-1) != 0)


@dataclass
class Block:
    """A block's documents with their word pairs and, once the pairs are counted, triples."""

    ids: pa.Array
    learnt: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray  # the place of each token's word
    counts: list[np.ndarray]  # in training texts, of the block's words and, once counted, pairs
    grams: list[Grams]

    @classmethod
    def read(cls, documents: pa.Table, table: pa.Table, words: Words, buckets: int) -> Block:
        """From the block's message of documents and a table of the answers that it got."""
        ((ids, known, learnt, lengths, ranked, ranks),) = (map(blocks.unpack, p) for p in documents["payload"].to_pylist())
        tokens = ranked.astype(np.int32)[ranks]
        del ranks
        answers = [[blocks.unpack(x) for x in p] for p in blocks.sorted_rows(table, "answers")]
        numbers, counts = (np.concatenate([a[i] for a in answers]) for i in (0, 1))
        starts, train = np.cumsum(lengths) - lengths, np.repeat(learnt == 1, lengths)

        def grams(last: np.ndarray, *contexts: np.ndarray) -> Grams:
            return Grams.read(last, contexts, tokens, numbers, starts, train, words, buckets)

        after = lambda first, others: np.concatenate([[first], others])
        every = np.full(len(numbers) + 1, words.tokens)
        found, known_counts = [grams(tokens, after(START, numbers), after(words.texts, counts), every)], [counts]
        if words.longer:
            pairs = found[0]
            seen = np.concatenate([blocks.unpack(p[0]) for p in blocks.sorted_rows(table, "pairs")])
            keys = after(START, pair_keys(pairs.contexts[0] + 1, pairs.before, pairs.word))
            found.append(grams(pairs.of_token, keys, after(words.texts, seen), after(words.texts, counts[pairs.shorter])))
            known_counts.append(seen)
        return cls(pa.array(ids, pa.int64(), mask=known == 0), learnt == 1, lengths, tokens, known_counts, found)


def _ask(words: Words, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Ask for the counts of a block's pairs or, once these are counted, of its triples."""

    def ask(documents: pa.Table, table: pa.Table) -> pa.Table:
        block, rows = Block.read(documents, table, words, buckets), []
        grams, shorter = block.grams[-1], block.counts[-1]
        for bucket, span in blocks.runs(grams.bucket):
            before = grams.before[span]
            firsts = np.flatnonzero(np.diff(before, prepend=-1))
            lengths = np.diff(np.append(firsts, len(before)))
            context, total, shorter_total = (x[before[firsts]] for x in grams.contexts)
            wanted = np.maximum.reduceat(grams.held[span].astype(np.int8), firsts)
            hot = words.parts(total) > 1
            parts = [context, lengths, wanted, grams.word[span], grams.seen[span], shorter[grams.shorter[span]]]
            payload = [blocks.pack(x) for x in [*parts, hot.astype(np.int8), shorter_total]]
            rows.append(("asked", documents["block"][0].as_py(), bucket, payload))
        return pa.Table.from_batches([blocks.messages(rows)])

    return ask


def _count(part: str, kept: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Add up a bucket's pairs or triples; tell each block their counts and what its contexts lack.

    Of a context: how many words followed it once, twice and so on to DISCOUNTED, and
    the probability of all words that followed it in the next shorter model, whose
    discounts are kept.
    """

    def count(table: pa.Table) -> pa.Table:
        asked = [(r["block"], list(map(blocks.unpack, r["payload"]))) for r in table.to_pylist()]
        contexts, context_place = np.unique(np.concatenate([a[0].astype(np.int64) for _, a in asked]), return_inverse=True)
        of_gram = np.repeat(context_place, np.concatenate([a[1] for _, a in asked]))
        word, seen, shorter = (np.concatenate([a[i] for _, a in asked]) for i in (3, 4, 5))
        shorter_total = np.ones(len(contexts), np.int64)
        shorter_total[context_place] = np.maximum(np.concatenate([a[7] for _, a in asked]), 1)
        order = np.lexsort((word, of_gram))
        new = (np.diff(of_gram[order], prepend=-1) != 0) | (np.diff(word[order], prepend=-1) != 0)
        place = np.empty_like(order)
        place[order] = np.cumsum(new) - 1
        firsts = order[new]
        counts = np.bincount(place, seen, len(firsts)).astype(np.int64)
        owner, followed = of_gram[firsts], counts > 0
        known = np.bincount(owner[followed], shared(shorter[firsts[followed]], kept), len(contexts)) / shorter_total
        rare = [np.bincount(owner[counts == r], minlength=len(contexts)) for r in range(1, DISCOUNTED + 1)]
        lacks = np.stack([*rare, known], axis=1)
        bucket, rows, at, of_context = table["bucket"][0].as_py(), [], 0, 0
        for block, (own, _, wanted, mine, *_) in asked:
            stats = lacks[context_place[of_context : of_context + len(own)][wanted == 1]]
            payload = [blocks.pack(counts[place[at : at + len(mine)]]), blocks.pack(stats.T.ravel())]
            rows.append((part, block, bucket, payload))
            at, of_context = at + len(mine), of_context + len(own)
        rows.append(("sums", -1, bucket, [blocks.pack(_count_of_counts(counts))]))
        hot = np.unique(context_place[np.concatenate([a[6] for _, a in asked]) == 1])
        if len(hot):
            rows.append(("hot", -1, bucket, [blocks.pack(contexts[hot]), blocks.pack(lacks[hot].ravel())]))
        lengths = np.bincount(owner[followed], minlength=len(contexts))
        stored = [contexts, lengths, word[firsts[followed]], counts[followed]]
        rows.append(("table", -1, bucket, [blocks.pack(x) for x in stored]))
        return pa.Table.from_batches([blocks.messages(rows)])

    return count


def _backed_off(
    shorter: np.ndarray, grams: Grams, answers: list[list[bytes]], kept: np.ndarray, hot: dict[int, np.ndarray]
) -> np.ndarray:
    """The probability of each pair's or triple's last word after its context, given those of the next shorter model."""
    counts = np.concatenate([blocks.unpack(a[0]) for a in answers])
    # The contexts that were asked about, as runs in the same order.
    firsts = grams.heads()
    wanted = np.maximum.reduceat(grams.held, np.flatnonzero(firsts))
    lacks = np.concatenate([blocks.unpack(a[1]).reshape(DISCOUNTED + 1, -1) for a in answers], axis=1).T
    heads = grams.before[firsts][wanted]
    if hot:
        keys = grams.contexts[0][heads]
        for i in np.flatnonzero(np.isin(keys, list(hot))):
            lacks[i] = hot[keys[i]]
    total = grams.contexts[1]
    # Learnt texts alone never back off.
    backoff = np.ones(len(wanted))
    backoff[wanted] = np.where(total[heads] > 0, freed(lacks[:, :DISCOUNTED], total[heads], kept) / (1 - lacks[:, -1]), 1.0)
    probability = shorter[grams.shorter]
    probability *= backoff[np.cumsum(firsts) - 1]
    seen = counts > 0
    probability[seen] = shared(counts[seen], kept) / total[grams.before[seen]]
    return probability


def _score(words: Words, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(documents: pa.Table, table: pa.Table) -> pa.Table:
        block = Block.read(documents, table, words, buckets)
        counts = block.counts[0]
        probability = words.probability(counts)
        for part, (kept, hot) in zip(PARTS, words.longer, strict=True):
            grams = block.grams.pop(0)  # the pairs make room for the triples
            probability = _backed_off(probability, grams, blocks.sorted_rows(table, part), kept, hot)
        base = np.log10((counts + 0.1) / (words.tokens + 0.1 * (words.distinct + 1)))
        starts = np.cumsum(block.lengths) - block.lengths
        return pa.table(
            {
                "doc_id": block.ids,
                "held_out": pa.array(~block.learnt),
                "n_tokens": pa.array(block.lengths, pa.int64()),
                "n_known": pa.array(np.add.reduceat((counts > 0).astype(np.int64)[block.tokens], starts)),
                "train_tokens": pa.array(np.full(len(starts), words.tokens), pa.int64()),
                "base_score": pa.array(np.add.reduceat(base[block.tokens], starts)),
                "score": pa.array(np.add.reduceat(np.log10(probability)[grams.of_token], starts)),
            }
        )

    return score


def _sums(rows: DataFrame) -> np.ndarray:
    """Add up the buckets' sums, a handful of numbers each."""
    return sum((blocks.unpack(r.payload[0]) for r in rows.toLocalIterator()), np.zeros(1, np.int64))


def katz_scores(docs: DataFrame, learn: str, model_path: str | None = None, hot_tokens: int = HOT_TOKENS) -> DataFrame:
    """Score every whole text with a model learnt from the rows where `learn` is true.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score, one row
    per input row. A null text is empty: only its end is scored. Repeated rows count
    each time. Without training rows all tokens are unknown and certain, so score is 0.
    The model's tables of words, pairs and triples lie under model_path, by part and bucket.
    """
    spark, buckets = docs.sparkSession, blocks.bucket_count(docs.sparkSession)
    work = model_path or new_workspace(spark, "katz")
    source = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn")
    )
    documents, split = blocks.write_documents(source.mapInArrow(_documents(buckets), blocks.MESSAGE), f"{work}/documents")
    single = blocks.write(blocks.by_bucket(split("words"), _count_words(buckets)), f"{work}/words")
    # The blocks' questions are answered; they would take up much space until the end.
    Storage(spark).delete_own(f"{work}/documents/part=words")
    sums = _sums(single("sums"))
    tokens, distinct, texts, *of_count = [*sums.tolist(), *[0] * (DISCOUNTED + 5)][: DISCOUNTED + 5]
    kept = discounts(dict(enumerate(of_count)))
    rare = np.array(of_count[1 : DISCOUNTED + 1])
    words = Words(tokens, distinct, texts, kept, float(freed(rare, tokens, kept)) if tokens else 1.0, hot_tokens)
    known = single("answers")
    for part in PARTS:
        asked = documents.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_ask(words, buckets), blocks.MESSAGE)
        shorter = words.longer[-1][0] if words.longer else words.kept
        counted = blocks.write(blocks.by_bucket(asked, _count(part, shorter)), f"{work}/{part}")
        hot: dict[int, np.ndarray] = {}
        for row in counted("hot").toLocalIterator():
            contexts, lacks = map(blocks.unpack, row.payload)
            for context, lack in zip(contexts.tolist(), lacks.reshape(len(contexts), -1), strict=True):
                hot[context] = hot.get(context, 0) + lack
        words.longer.append((discounts(dict(enumerate(_sums(counted("sums")).tolist()))), hot))
        known = known.unionByName(counted(part))
    return (
        documents.groupBy("block")
        .cogroup(known.groupBy("block"))
        .applyInArrow(
            _score(words, buckets),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents, learning from nine tenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return katz_scores(docs, "crc32(cast(doc_id AS string)) % 10 != 0")
