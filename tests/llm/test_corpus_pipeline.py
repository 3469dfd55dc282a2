"""The whole pipeline over a few documents. All texts are made up."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm import bpe
from ledgerline.session import new_workspace


def test_each_stage_takes_effect(spark):
    choice = random.Random(7)
    vocabulary = ["".join(choice.choices("abcdefghijklmnopqrstuvwxyz", k=choice.randint(3, 8))) for _ in range(2000)]
    prose = lambda: "\n".join(" ".join(choice.choices(vocabulary, k=12)).capitalize() + "." for _ in range(10))
    clean, copied, menu = prose(), prose(), prose()
    question = " ".join(choice.choices(vocabulary, k=30))
    docs = [
        (1, clean),
        (2, copied),
        (3, copied + "\nOne more line stands here."),
        (4, prose() + "\n" + question + "."),
        (5, menu + "\nAll rights reserved."),
        (6, prose() + "\nWrite to jane.roe@example.org about it."),
        (7, "too short"),
        (8, ""),
        (9, None),
    ]
    folder = new_workspace(spark, "test-pipeline")
    rows = [(i, text, None, "web", None) for i, text in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    tokenizer = Tokenizer.from_str(bpe.tokenizer_text())
    found = {r.doc_id: tokenizer.decode(r.ids) for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(found) == {1, 2, 5, 6}
    assert (found[1], found[2], found[5]) == (clean, copied, menu)
    assert "jane.roe" not in found[6] and len(found[6]) == len(docs[5][1])
