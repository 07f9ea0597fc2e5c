"""The n-gram join agrees with comparing every pair of sets.

The texts are made up for the test: random words, copies with a few words
changed, a shared passage, short texts and odd rows.
"""

from __future__ import annotations

import random

import pytest

from dosemart.llm.ngram_join import _groups, drop_near_copies, linked_components


def _brute(rows, width, num, den):
    sets = []
    for doc, text in rows:
        w = (text or "").encode().lower().split()
        grams = {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
        sets.append((doc, grams))
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and den * len(a & b) >= num * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(sets):
        if doc is not None:
            least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted(((d, len(s), least.get(find(i)) if s else d) for i, (d, s) in enumerate(sets)), key=str)


def _texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=60)
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "Ab"), (1004, "aB"), (1005, "É b c"),
            (1006, "é b c"), (1007, "one two three"), (None, "one two  THREE"), (1007, "one two three")]
    for i in range(60):
        base = rng.choices(vocabulary, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy)))
        rows.append((len(rows), " ".join(passage + rng.choices(vocabulary, k=rng.randint(0, 12)))))
    return rows


@pytest.mark.parametrize("width,share", [(3, (90, 100)), (5, (4, 5))])
def test_matches_brute_force(spark, width, share):
    rows = _texts(width)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS sid")
    got = linked_components(df.repartition(5), width, share)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == _brute(rows, width, *share)


def test_empty_table(spark):
    assert linked_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id_are_judged_each_by_itself(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(1, one), (2, one + " more"), (2, two), (3, three), (3, three), (3, two + " more"), (4, None), (4, ""),
            (None, one), (1, three + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS root")
    kept = drop_near_copies(docs.repartition(3))
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted(
        [(1, one), (2, two), (1, three + " more"), (4, None), (4, ""), (None, one)], key=str)


def test_one_document_of_each_group_stays(spark):
    rows = [(i, t) for i, t in enumerate(t for _, t in _texts(7))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"] for r in drop_near_copies(docs).collect()}
    assert kept == {component for _, _, component in _brute(rows, 5, 4, 5)}


def test_groups_hold_every_set_with_a_possible_partner_and_no_other(spark):
    rng = random.Random(3)
    grams = [rng.getrandbits(64) - (1 << 63) for _ in range(60)]
    heads = [(row << 30, rng.randint(60, 120), rng.sample(grams, 12)) for row in range(100)]
    places = [(row, n, pos, gram) for row, n, prefix in heads for pos, gram in enumerate(prefix)]
    expected = {(row, pos) for row, n, pos, gram in places for other, m, at, same in places
                if same == gram and other != row and 9 * (n + m) <= 19 * min(n - pos, m - at)}
    found = _groups(spark.createDataFrame(heads, "row long, n int, prefix array<long>").repartition(3), (9, 10))
    assert 0 < len(expected) < len(places)
    assert sorted((r["row"], r["pos"]) for r in found.collect()) == sorted(expected)
