"""What runs inside tasks, on small made-up data, against brute force."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np

from dosemart.llm.neighbours import Graph
from dosemart.llm.packing import pack
from dosemart.llm.quality import fit_tables
from dosemart.llm.textblocks import tidy
from dosemart.llm.topk import BallTree
from dosemart.llm.toxicity import END, QUOTED, REPORTED, Lexicon, quotations, reported


def test_graph_search_finds_nearly_all_neighbours():
    x = np.random.default_rng(1).normal(size=(1500, 16))
    hits = 0
    for q, (at, _) in zip(x[:50], Graph(x).find(x[:50], 10)):
        hits += len(set(at[:10]) & set(((x - q) ** 2).sum(1).argsort()[:10]))
    assert hits >= 0.9 * 500


def test_ball_tree_is_exact():
    x = np.random.default_rng(2).integers(-20, 20, (700, 8)).astype(float)
    tree = BallTree(x)
    for q in x[:40]:
        _, value = tree.find(q, 5, None)
        assert sorted(value, reverse=True)[:5] == sorted(x @ q, reverse=True)[:5]


def test_every_token_is_packed_once():
    rng = np.random.default_rng(3)
    documents = [rng.integers(2, 50, rng.integers(0, 90)).astype(np.uint32) for _ in range(60)]
    documents = [np.append(d, np.uint32(1)) for d in documents]
    seen, lengths = [], []
    for sequence in pack(documents, 32):
        lengths.append(sum(length for _, _, length in sequence))
        seen += [(i, k) for i, start, length in sequence for k in range(start, start + length)]
    assert sorted(seen) == [(i, k) for i, d in enumerate(documents) for k in range(len(d))]
    assert sum(n < 32 for n in lengths) <= 1 and max(lengths) <= 32


def test_lexicon_finds_misspellings_and_context_discounts_quotes():
    lexicon = Lexicon({"scoundrel" + END: 0.9, "villai": 0.8}, frozenset({"villas"}))
    assert lexicon.weigh("scoundrel") == (0.9, 0) and lexicon.weigh("villainous") == (0.8, 0)
    for word in ("scoundrl", "scoumdrel", "scounddrel", "csoundrel", "scoundrle", "vilalinous"):
        assert lexicon.weigh(word)[1] == 1
    assert lexicon.weigh("sound") == lexicon.weigh("villas") == (0.0, 0)
    assert quotations(b'he wrote "you oaf" to me') == ([9], [18]) and quotations(b'he wrote "you oaf') == ([], [])
    assert reported("he wrote ") and not reported("you ")
    assert QUOTED < REPORTED < 1


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(4).uniform(size=(3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((fit_tables(x[:2000], y[:2000]).score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9


def test_freed_memory_goes_back_to_the_system():
    in_use = lambda: int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10
    kept = []

    def work(batches):
        for _ in batches:
            held = [b"x" * n for n in range(2000, 12_000)]
            kept.append(b"x" * 2001)  # lies behind the others, so that the heap can't just shrink
            yield len(held)

    before = in_use()
    assert list(tidy(work)([0, 1, 2])) == [10_000] * 3
    assert in_use() - before < 20
