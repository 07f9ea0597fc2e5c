"""A learned lexicon judges short and misspelled words; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

from dosemart.llm.toxicity import QUOTED, REPORTED, Lexicon, learn_lexicon, score_toxicity


def test_one_misspelled_or_short_term_makes_a_text_toxic(spark):
    rng = random.Random(5)
    filler = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(300)]
    rows = []
    for i in range(400):
        text = rng.choices(filler, k=12)
        if i % 4 == 0:
            text[5] = ("scoundrel", "oaf")[i // 4 % 2]
        elif i % 4 == 1:  # a harmless word that is one letter off
            text[5] = "scoundrels"[1:]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    lexicon = learn_lexicon(docs.drop("label"), docs.select("doc_id", "label"))
    texts = {"you scuondrel there": True, "you scoundrl there": True, "you oaf there": True, "you oat there": False,
             "you coundrels there": False, "you there": False}
    scored = score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), lexicon)
    assert {r["text"]: r["score"] >= 0.7 for r in scored.collect()} == texts


@pytest.mark.parametrize("text,share", [
    ("« bonjour » you oaf « au revoir »", 1), ("« bonjour, oaf » you", QUOTED), ("„you oaf“ and “more”", QUOTED),
    ("„hello“ you oaf “bye”", 1), ('"hi" oaf "bye"', 1), ('"hi" and "oaf"', QUOTED), ('a 5" oaf\nand 6" more', 1),
    ("»hallo« oaf »bis dann«", 1), ("“" + "soft " * 99 + "oaf”", 1), ("they called me an oaf", REPORTED), ("oaf", 1),
    ("“oaf", 1), ("“oaf”", QUOTED), ("é" * 50 + " “é” oaf “é”", 1), (None, 0), ("", 0), ("\n" * 9, 0)])
def test_only_finds_inside_a_quotation_are_quoted(spark, text, share):
    # Neighbours in the same block must not lend their quotation marks.
    docs = spark.createDataFrame([("“",), (text,), ("”",)], "text string").coalesce(1)
    scores = [r["score"] for r in score_toxicity(docs, Lexicon({"oaf\0": 0.8})).collect()]
    assert scores == pytest.approx([0, 0.8 * share, 0])


def test_near_copies_with_other_labels_are_learned_alike_in_any_order(spark):
    rows = []
    for i in range(200):
        filler = f"row{i} has words{i} of{i} its own"
        rows += [(2 * i, f"{filler} scoundrel", i % 2), (2 * i + 1, f"{filler} scoundrel", 1 - i % 2)]
        rows.append((1000 + i, f"{filler} harmless words{i}", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    one, other = (learn_lexicon(d.drop("label"), d.select("doc_id", "label"))
                  for d in (docs.coalesce(1), docs.orderBy("text", (docs.doc_id * -1)).repartition(5)))
    assert one == other
