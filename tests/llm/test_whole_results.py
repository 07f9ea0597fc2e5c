"""Whole results against brute force: vectors with odd components, shards of equal texts, and
token ids of letters with combining marks. All rows are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dosemart.llm.packing import pack_documents
from dosemart.llm.shards import assign_shards
from dosemart.llm.topk import highest_products

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_products_leave_out_what_is_not_finite(spark):
    some = random.Random(1)
    rows = [(i, [some.choice([-1.5, 0.01, 0.5, 2.0]) for _ in range(3)], "x") for i in range(300)]
    rows += [(300, [float("nan"), 9.0, 9.0], ""), (301, [float("inf"), 9.0, 9.0], ""), (302, [None, 9.0, 9.0], ""),
             (303, None, ""), (304, [-float("inf"), 9.0, 9.0], "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string")
    good = {i: [floor(64 * float(np.float32(x))) for x in v] for i, v, _ in rows
            if v and all(x is not None and isfinite(x) for x in v)}
    got = defaultdict(list)
    for r in highest_products(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 300, 20):
        best = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)[:20]
        assert got.pop(q) == [(i, -score) for score, i in best]
    assert not got


def test_equal_texts_share_a_shard(spark):
    some = random.Random(2)
    texts = ["".join(some.choices("abcdef ", k=some.randint(1, 400))) for _ in range(400)]
    rows = [(i, some.choice(texts), some.choice(["en", "fr", None]), some.choice("xyz")) for i in range(2000)]
    rows += [(3000 + i, None, "en", "x") for i in range(5)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 8).collect()
    text, shards, sizes = {r[0]: r[1] for r in rows}, defaultdict(set), defaultdict(int)
    for r in got:
        shards[text[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(got) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) <= 1.2 * min(sizes.values())


def test_ids_are_those_of_the_tokenizer(spark):
    texts = ["H̱asan a vu T̈ et W̊.", "J̌ Y̊, İstanbul ΟΔΟΣ Σ", "ÉTÉ été ÉTÉ Straße", "The END.",
             None, "", " \n", "don't STOP <|endoftext|> x", "日本語 и Ёлка", "A" * 5000, "ẞ Ǆ ﬁ H̱"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, ids = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for p in pack_documents(frame, TOKENIZER, 64).orderBy("doc_id", "start").collect():
        assert p["start"] == len(ids[p["doc_id"]])
        ids[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert dict(ids) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
