"""Divergence of sources against a plain version. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(docs, least, top):
    docs = [(lang or "", source or "", TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for text, lang, source in docs]
    out = set()
    for lang in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == lang]
        held = Counter(t for _, _, terms in own for t in set(terms))
        kept = {t for t, n in held.items() if n >= least}

        def share(sources, kept=kept, own=own):
            n = Counter(t for _, s, terms in own if s in sources for t in terms if t in kept)
            return n, {t: 1 + 10**9 * (n[t] + 2) // (n.total() + 2 * len(kept)) for t in kept}

        sources = {s for _, s, _ in own}
        by_source, (_, usual) = {s: share({s}) for s in sources}, share(sources)
        f = lambda p, q: (p - q) ** 2 // (p + q)
        for s, (n, p) in by_source.items():
            pairs = [(-sum(f(p[t], by_source[o][1][t]) for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-f(p[t], usual[t]), t.encode()) for t in kept if n[t] and p[t] > usual[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    words = ["the", "The", "été", "naïve", "日本", "b2b", "a-b", "x_y", "𝔘", "ÉTÉ"] + [f"w{chr(97 + i)}" for i in range(20)]
    out = [(" ".join(draw.choices(words[i % 5 :], k=draw.randrange(40))), draw.choice(["en", "de", None, ""]), draw.choice(["a", "b", "c", "é", None])) for i in range(200)]
    return out + [(None, "en", "only nulls"), ("", None, "a"), ("rare words alone", "fr", "a"), ("other", "fr", "b"), ("hot " * 20000, "en", "a")] + out[:20]


@pytest.mark.parametrize("limits", [{}, {"counted": 5, "summed": 1}])
def test_equals_a_plain_comparison(spark, rows, limits):
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "text string, lang string, source string, term string, n int").repartition(5)
    found = divergence.source_divergence(docs, least_documents=10, top=4, **limits)
    found = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 10, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
