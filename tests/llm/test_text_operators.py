"""Operators on document texts against plain Python versions. All texts are made up."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from ledgerline.llm import blocks, bpe, decontamination, katz, languages, near_duplicates, pseudonyms, quality, token_counts
from ledgerline.llm.token_counts import counted, edited, segments, sums_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i % 700}" for i in range(3000))
TEXTS = [
    (1, "The cat sat on the mat and looked at the dog. It slept.\nThe end."),
    (2, "The cat sat on the mat and looked at the dog. It slept.\nThe end."),
    (3, "THE cat sat on the  mat and looked at the dog. It slept.\nThe end. Yes"),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "one two"),
    (8, LONG),
    (9, LONG + " more"),
    (10, "a b a b a b a b\n\nx\nx\n<|endoftext|> é "),
    (11, "x" * 400 + " " + "x" * 400),
    (11, "another text under the same id"),
    (None, "one two"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other") for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("hot_tokens", [katz.HOT_TOKENS, 3])
def test_scores_equal_a_plain_katz_model(docs, hot_tokens):
    learnt = [words(text) + ["</s>"] for i, text in TEXTS if i is not None and zlib.crc32(str(i).encode()) % 10]
    one = Counter(w for t in learnt for w in t)
    kept1 = katz.discounts(Counter(one.values()))
    share = lambda kept, n: n * (kept[n] if n <= katz.DISCOUNTED else kept[0])
    total = sum(one.values())
    unknown = 1 - sum(share(kept1, n) / total for n in one.values())
    single = lambda context, w: share(kept1, one[w]) / total if one[w] else unknown

    def longer(n, shorter):
        """The model of n words: what followed each context, and a word's probability after it."""
        seen = Counter(gram for t in learnt for gram in grams(t, n))
        kept, after = katz.discounts(Counter(seen.values())), defaultdict(dict)
        for gram, count in seen.items():
            after[gram[:-1]][gram[-1]] = count

        @cache
        def backoff(context):
            size = sum(after[context].values())
            left = 1 - sum(share(kept, n) / size for n in after[context].values())
            return left / (1 - sum(shorter(context[1:], w) for w in after[context]))

        def probability(context, w):
            if context not in after:
                return shorter(context[1:], w)
            if w in after[context]:
                return share(kept, after[context][w]) / sum(after[context].values())
            return backoff(context) * shorter(context[1:], w)

        return after, probability

    grams = lambda t, n: zip(*(["<s>"] * (n - 1 - k) + t for k in range(n - 1)), t, strict=False)
    after2, pair = longer(2, single)
    after3, triple = longer(3, pair)
    for after, model in ((after2, pair), (after3, triple)):
        for context in after:
            assert sum(model(context, b) for b in one) + model(context, "never seen") == pytest.approx(1)
    found = katz.katz_scores(docs, "crc32(cast(doc_id AS string)) % 10 != 0", hot_tokens=hot_tokens).collect()
    expected = defaultdict(list)
    for i, text in TEXTS:
        expected[i].append(sum(math.log10(triple(g[:-1], g[-1])) for g in grams(words(text) + ["</s>"], 3)))
    assert len(found) == len(TEXTS)
    for i, scores in expected.items():
        assert sorted(r.score for r in found if r.doc_id == i) == pytest.approx(sorted(scores))
    assert katz.katz_scores(docs.limit(0), "true").count() == 0


def test_scores_do_not_depend_on_how_many_words_a_block_holds(spark):
    # Together, the learnt texts have 50,000 words and as many pairs; apart, an eighth of both.
    texts = [(i, " ".join(f"w{i * 6250 + k}" for k in range(6250))) for i in range(8)]
    unlearnt = [(100 + i, f"w{i * 6250 + 6000} w{i * 6250 + 6001} w{i * 6250 + 7} new w3 w4") for i in range(8)]
    docs = spark.createDataFrame(texts + unlearnt, "doc_id long, text string")
    together, apart = (
        {r.doc_id: r.score for r in katz.katz_scores(d, "doc_id < 100").collect()} for d in (docs.coalesce(1), docs.repartition(8, "doc_id"))
    )
    assert len(together) == 16 and all(-1000000 < score < 0 for score in together.values())
    assert together == pytest.approx(apart)


def test_scoring_shuffles_answers_but_no_documents(docs):
    plan = katz.katz_scores(docs, "true")._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if " Exchange " in line]
    assert len(exchanged) == 1 and "Bucketed: true" in plan[: plan.index(exchanged[0])]


def test_a_block_takes_little_memory_for_each_token():
    import tracemalloc

    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    # Made-up texts, whose words repeat while most of their triples do not.
    picked = np.random.default_rng(1).zipf(1.3, (400, 1000)) % 50_000
    texts = pa.record_batch({"doc_id": range(400), "text": [" ".join(map(str, row)) for row in picked], "learn": [i % 10 > 0 for i in range(400)]})
    peaks = []

    def traced(step, *tables):
        tracemalloc.start()
        found = step(*tables)
        peaks.append(tracemalloc.get_traced_memory()[1] / picked.size)
        tracemalloc.stop()
        return found

    part = lambda table, name: table.filter(pc.equal(table["part"], name))
    split = traced(lambda: pa.Table.from_batches(katz._documents(1)(iter([texts]))))
    documents, known = part(split, "documents"), part(katz._count_words(1)(part(split, "words")), "answers")
    kept = katz.discounts({})
    model = katz.Words(picked.size, 50_000, 360, kept, 0.1, katz.HOT_TOKENS)
    for name in katz.PARTS:
        counted = katz._count(name, kept)(traced(katz._ask(model, 1), documents, known))
        known = pa.concat_tables([known, part(counted, name)])
        model.longer.append((kept, {}))
    assert traced(katz._score(model, 1), documents, known).num_rows == 400
    assert max(peaks) < 90  # bytes


def test_packed_numbers_come_back_exactly_beside_a_negative_one():
    import numpy as np

    from ledgerline.llm.blocks import pack, unpack

    for values in ([-1, (1 << 60) + 1], [-(1 << 62), 5], [-1, 255], [-3, -2], [0, (1 << 62) + 1], [-1, 0]):
        assert unpack(pack(np.array(values))).tolist() == values


def test_pairs_keep_their_own_keys_however_many_words_there_are():
    import numpy as np

    firsts = np.array([0, 1, 5, (1 << 31) - 1, 1 << 31, 1 << 40, (1 << 40) + 5])
    lasts = np.array([0, 1, 5, (1 << 32) - 1, 1 << 32, (1 << 32) + 5, 1 << 41])
    place, last = (x.ravel() for x in np.meshgrid(np.arange(len(firsts)), lasts))
    keys = katz.pair_keys(firsts, place, last)
    assert len(set(keys.tolist())) == len(keys)
    small = (place < 4) & (last < 1 << 32)
    assert (keys[small] == katz.pair_keys(firsts[:4], place[small], last[small])).all() and (keys[small] >= 0).all()


def test_quality_measures_equal_plain_counts(docs):
    def measures(text):
        text = text or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(w, w[1:], w[2:], strict=False))
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    found = quality.judged(docs).selectExpr("doc.doc_id", "doc.score", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(tuple(r) for r in found.collect()) == Counter((i, "other", *measures(text)) for i, text in TEXTS)


def test_menus_and_notices_go_and_prose_stays(spark):
    prose = "\n".join(" ".join(f"w{i}x{k}" for k in range(12)) + "." for i in range(20))
    menu = "\n".join("Home | News | Sport | About | Contact" + str(i) for i in range(60))
    rows = [(1, prose + "\nAll rights reserved.\nHome | News | Sport | About"), (2, menu + "\n" + prose[:300])]
    found = {r.doc.doc_id: r for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].cleaned == prose
    assert not found[2].kept


def test_lines_go_only_for_what_fills_them(spark):
    stay = [
        "Grandmother baked cookies for the whole village.",
        "The ship was powered by two engines.",
        "I want to share this story with you.",
        "The court read the privacy policy and found that it kept every promise.",
        "ภาษาไทยเขียนโดยไม่มีเครื่องหมาย" * 20,
        "Two Short Titles",
        "Of One Text",
        "",
    ]
    go = [
        "Home",
        "About us",
        "Login",
        "Powered by WordPress",
        "Share this article:",
        "© 2024 Example Ltd. All rights reserved.",
        "Licensed under the Apache License, Version 2.0.",
        "We use cookies to improve your visit.",
        "word " * 100,
    ]
    rows = spark.createDataFrame([("\n".join(stay + go),), ("\n".join(go),), (None,), ("",)], "text string")
    assert [r.cleaned for r in quality.judged(rows).collect()] == ["\n".join(stay), "", "", ""]


@pytest.mark.parametrize("block_members", [near_duplicates.BLOCK_MEMBERS, 3])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, docs, monkeypatch, block_members):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block_members)
    rows = [(i, text) for i, text in TEXTS if i not in (None, 11)]
    base = [f"t{i}" for i in range(60)]
    for k in range(40):  # copies with more and more changes, linked in a chain
        rows.append((100 + k, " ".join(base[:-1] + [f"n{k}"] if k % 2 else base[k % 7 :])))
    sets = {}
    for i, text in rows:
        w = words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(docs).count() == len(TEXTS)


def test_every_signature_pair_within_the_distance_shares_a_bucket():
    import numpy as np

    random = np.random.default_rng(1)
    one = random.integers(0, 1 << 16, (300, near_duplicates.SYMBOLS), np.uint16)
    other = one.copy()
    for row in other:
        row[random.permutation(near_duplicates.SYMBOLS)[: near_duplicates.GUARANTEED]] ^= 1
    assert (near_duplicates.bucket_keys(one) == near_duplicates.bucket_keys(other)).any(axis=1).all()


def test_leaks_are_found_with_other_values(spark):
    items = [(1, "A train leaves Rome at 9 with 120 km to go and Anna pays 15 eur for the ticket to Milan today."), (2, "two words")]
    texts = [
        (1, "Well. A train leaves Oslo at 7 with 300 km to go and Bert pays 22 eur for the ticket to Bergen today. Yes"),
        (2, "A train is a train and nothing else of that kind."),
        (3, "Here two words stand"),
        (4, None),
        (5, ""),
        (None, "two words"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(1, 1, True), (3, 2, False)}
    assert decontamination.leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark.limit(0)).count() == 0


def test_parts_changed_words_and_placeholders_do_not_hide_leaks(spark):
    long = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(59)]
    heavy = "Anna has 5 kg, Bert has 7 kg."
    items = [(1, " ".join(long)), (2, " ".join(long[::-1][:20])), (3, " ".join(long[::2][:11])), (4, heavy)]
    other = lambda text, at: " ".join("changed" if i == at else w for i, w in enumerate(text.split()))
    texts = [
        (1, "Well " + " ".join(long[10:39]) + " and on"),
        (2, "Well " + other(items[1][1], 10) + " and on"),
        (3, "Well " + other(items[2][1], 5) + " and on"),
        (4, f"Well. {heavy} So"),
        (5, " ".join(long[10:20]) + " is too little, as is Anna has 6 kg, Bert has 7 kg."),
    ]
    tables = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.leaks(*tables).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(i, i, False) for i in range(1, 5)}


def test_leaks_equal_a_plain_search_for_windows(spark):
    import random

    choice = random.Random(5)
    name = lambda n: "".join(chr(97 + int(d)) for d in f"{n:04d}")
    items = [(i, [name(100 * i + k) for k in range(choice.randint(17, 45))]) for i in range(6)]
    texts = []
    for doc_id in range(150):
        item = list(choice.choice(items)[1])
        start = choice.randint(0, len(item) // 2)
        part = item[start : start + choice.randint(8, len(item))]
        for _ in range(choice.randint(0, 3)):
            at = choice.randrange(len(part))
            part[at : at + 1] = choice.choice([[], ["zz"], ["yy", "zz"]])
        texts.append((doc_id, ["xx"] * choice.randint(0, 3) + part + ["xx"] * choice.randint(0, 3)))
    expected, size = set(), decontamination.WINDOW_WORDS
    for doc_id, doc in texts:
        windows = {tuple(doc[i : i + size]) for i in range(len(doc) - size + 1)}
        for item_id, item in items:
            places = [i for i in range(len(item) - size + 1) if tuple(item[i : i + size]) in windows]
            covered = {i + k for i in places for k in range(size)}
            long = any(set(range(i, i + decontamination.LONG_RUN_WORDS - size + 1)) <= set(places) for i in places)
            if places and (long or 2 * max(len(places), len(covered) - size + 1) >= len(item) - size + 1):
                expected.add((doc_id, item_id))
    table = lambda rows, key: spark.createDataFrame([(i, " ".join(w)) for i, w in rows], f"{key} long, text string")
    found = decontamination.leaks(table(texts, "doc_id"), table(items, "item_id")).collect()
    assert 30 < len(expected) < 150 and {(r.doc_id, r.item_id) for r in found} == expected


def test_pseudonyms_keep_formats_and_can_be_undone(spark):
    text = (
        "Mail a.b@mail.example.com, call (017) 555-7713, from 97.51.17.173. Card 4111 1111 1111 1111 on 2024-02-29, "
        "31.12.1999 or 12/31/1999, DE89 3704 0044 0532 0130 00. Version 1.2.3.4.5 of 999.1.1.1 stays."
    )
    key = b"key"
    new, counts = pseudonyms.pseudonymised(text, key)
    assert set(counts.values()) == {1} and len(counts) == 8
    assert new.endswith("Version 1.2.3.4.5 of 999.1.1.1 stays.") and "4111 1111" not in new
    assert pseudonyms.pseudonymised(new, key, back=True)[0] == text
    for size in (1, 2, 7, 100, 1000):
        assert sorted(pseudonyms.permuted(i, size, key) for i in range(size)) == list(range(size))
    rows = spark.createDataFrame([(text, 1), (text, 2), (None, 3), ("plain", 4)], "text string, found long")
    found = pseudonyms.with_pseudonyms(rows, "key").collect()
    assert len({r.doc.text for r in found if r.doc.found < 3}) == 1
    assert {r.doc.text for r in found if r.doc.found > 2} == {None, "plain"}


def test_only_valid_values_change_and_all_can_be_undone():
    import random

    choice, key = random.Random(3), b"key"
    digits = lambda n: "".join(choice.choices("0123456789", k=n))
    for _ in range(400):  # made-up numbers
        body = digits(choice.choice([12, 15, 18]))
        number = body + str(pseudonyms.luhn(body))
        social = f"{choice.randint(1, 665):03d}-{choice.randint(1, 99):02d}-{choice.randint(1, 9999):04d}"
        grouped = " ".join(number[i : i + 4] for i in range(0, len(number), 4))
        token = "".join(choice.choices("abcXYZ019_/", k=choice.choice([32, 33, 90])))
        for value in (number, grouped + " 12", social, f"'{token}'", f"é.{digits(3)}@a-b.example.org"):
            new, counts = pseudonyms.pseudonymised(value, key)
            assert sum(counts.values()) == 1 and len(new) == len(value)
            assert pseudonyms.pseudonymised(new, key, back=True)[0] == value
    for text in ("at 1700000000000 ms", "4111 1111 1111 1112", "000-12-3456", "01.2.3.4", "@example.com"):
        assert pseudonyms.pseudonymised(text, key) == (text, {})


def test_pseudonyms_of_very_long_words_take_linear_time():
    import time

    start, token = time.monotonic(), "a1" * 100_000
    for text in (token, f"'{token}'", f"{token}@example.com", "a@" * 100_000, "'" * 200_000 + "1"):
        new, _ = pseudonyms.pseudonymised(text, b"key")
        assert pseudonyms.pseudonymised(new, b"key", back=True)[0] == text
    assert time.monotonic() - start < 60


def test_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    text = bpe.tokenizer_text()
    library = Tokenizer.from_str(text)
    expected = Counter()
    for i, t in TEXTS:
        ids = library.encode(t or "", add_special_tokens=False).ids
        expected[i, tuple(ids), library.decode(ids, skip_special_tokens=False)] += 1
    found = bpe.encode_documents(docs, text).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == expected
    assert bpe.encode_documents(docs.limit(0), text).count() == 0


def test_edited_counts_equal_counts_from_scratch(spark):
    import random

    choice, text = random.Random(1), bpe.tokenizer_text()
    parts = ["字", "。", "ไทย", "a.", "2,", "a", "the ", "it's ", " ", "\n", "  ", "é", "12", "!?", " word", "<|endoftext|>", "'", "x y z "]
    some = lambda n: "".join(choice.choices(parts, k=n))
    for size in [0, 3, 300, 900] * 15:
        now = some(size)
        pieces = segments(now)
        lengths, tree = list(map(len, pieces)), sums_of(counted(text, pieces))
        for _ in range(3):
            change = choice.randint(0, len(now) + 2), choice.choice([0, 1, 5, 700]), some(choice.choice([0, 1, 4, 400]))
            now, lengths, tree, _ = edited(text, now, lengths, tree, *change)
            assert sum(lengths) == len(now) and tree[1] == counted(text, [now])[0]
    assert max(map(len, segments("一个句子。" * 1000))) < 600
    rows = spark.createDataFrame([(1, None, None), (2, "abc", [(9, 0, " d")])], f"doc_id long, text string, edits array<{token_counts.EDIT}>")
    found = token_counts.apply_edits(token_counts.with_trees(rows, text), text).collect()
    assert {(r.doc_id, r.text, r.n_tokens) for r in found} == {(1, "", 0), (2, "abc d", counted(text, ["abc d"])[0])}


def test_languages_are_told_apart_on_held_out_texts(spark):
    import random

    choice = random.Random(2)
    common = {"en": "the of and to in is that it was for".split(), "de": "der die und das ist nicht ein zu von mit".split()}
    rows = [(i, " ".join(choice.choices(common[lang], k=30)), lang) for i in range(300) for lang in common]
    table = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !?", "de")], "doc_id long, text string, lang string")
    classifier = languages.train(languages.training_rows(table, "doc_id < 200"))
    found = languages.identified(table, classifier).join(table.select("doc_id", "lang").distinct(), "doc_id").collect()
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    held = languages.identified(table.where("lang = 'de' AND doc_id BETWEEN 200 AND 899"), classifier).collect()
    assert sum(r.lang_pred == "de" for r in held) >= 0.98 * len(held)
    copies = spark.range(5000).selectExpr("id AS doc_id", "'the of and to in' AS text", "'en' AS lang").unionByName(table)
    drawn = Counter(language for *_, language in languages.training_rows(copies, "true", texts=100))
    assert drawn == {"en": 100, "de": 100}
    assert languages.training_rows(table, "false") == []
    assert languages.identified(table, None).where("lang_pred != 'und'").isEmpty()


def test_written_messages_leave_no_shuffle_files(spark, tmp_path):
    files = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ").count("shuffle_")
    before = files()
    rows = spark.range(1000).selectExpr("'a' AS part", "id AS block", "0 AS bucket", "array(encode('x', 'UTF-8')) AS payload").repartition(4, "block")
    written = blocks.write(rows, str(tmp_path / "messages"))
    assert files() <= before
    assert written("a").count() == 1000
