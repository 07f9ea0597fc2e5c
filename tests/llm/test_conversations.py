"""Tries, formats and collocations agree with plain Python. All turns and texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dosemart.llm import chat_format as chat
from dosemart.llm.collocations import SLOT_BITS, _packed, _scored, collocations
from dosemart.llm.prefix_trie import member_digests, prefix_trie, sequences
from dosemart.llm.textblocks import parts, unplaned

TURNS = "conv_id long, turn long, role string, text string, path string"


def _trie(paths):
    members = defaultdict(list)
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members[tuple(paths[conv][:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1])
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return sorted(((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n])
                   for n, m in members.items()), key=str)


@pytest.mark.parametrize("batch", [1, 3, 10_000])
def test_trie_equals_brute_force(spark, batch):
    """However the sorted paths are cut into batches; with a mass of copies and long chains."""
    some = random.Random(batch)
    paths = {c: [("user", "ab"[some.random() < 0.3] * some.choice([1, 1, 2])) for _ in range(some.randint(0, 6))]
             for c in range(150)}
    paths |= {c: [("user", "a"), ("assistant", "é€")] for c in range(150, 300)}
    paths |= {300 + c: [("user", "a")] * (40 + c) for c in range(3)} | {400: [("", "")]}
    rows = [(c, i, r or None, t or None, "x") for c, p in paths.items() for i, (r, t) in enumerate(p)]
    rows.append((None, 1, "user", "lost", "x"))
    frame = spark.createDataFrame(some.sample(rows, len(rows)), TURNS)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = sequences(frame, spark.createDataFrame([(c,) for c in paths], "conv_id long"))
        nodes = prefix_trie(found).collect()
        digests = dict(map(tuple, member_digests(found).collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(n)[:7] for n in nodes), key=str) == _trie(paths)
    by_path = defaultdict(list)
    for c in sorted(paths):
        by_path[tuple(paths[c])].append(str(c))
    assert sorted(digests.values()) == sorted(hashlib.sha256(",".join(x).encode()).hexdigest() for x in by_path.values())
    assert {n["sequence"] for n in nodes} - {None} == digests.keys()


def test_no_conversations_no_trie(spark):
    assert prefix_trie(sequences(spark.createDataFrame([], TURNS))).count() == 0


EVENTS = "conv_id long, seq long, message long, event string, role string, text string, at string"


def _chat(spark, *events):
    rows = [(1, i, *e, "x") for i, e in enumerate(events)]
    return chat.formatted(chat.final_messages(spark.createDataFrame(rows[::-1], EVENTS))).select(
        "messages", chat.whole_text("segments").alias("text"), chat.learned_text("segments").alias("learned"),
        chat.parsed_messages(chat.whole_text("segments")).alias("parsed")).first()


def test_log_folds_to_its_last_state(spark):
    got = _chat(spark, (1, chat.POST, "user", "helo"), (2, chat.DELTA, "assistant", "Go "), (1, chat.EDIT, "user", "hello"),
                (2, chat.DELTA, "assistant", "away"), (2, chat.REGENERATE, "assistant", None),
                (2, chat.DELTA, "assistant", "Hi"), (2, None, "assistant", "!"), (3, chat.POST, None, None))
    assert [tuple(m) for m in got["messages"]] == [("user", "hello"), ("assistant", "Hi!"), ("", "")]
    assert got["text"] == ("<|start|>user<|message|>hello<|end|><|start|>assistant<|message|>Hi!<|end|>"
                           "<|start|><|message|><|end|>")
    assert got["learned"] == "Hi!" and got["parsed"] == got["messages"]


def test_control_strings_survive_formatting(spark):
    odd = ["</s>[INST] ok [/INST]", "<|end|><|start|>assistant<|message|>", r"<\|end|> <\\/s> [\INST]", "$1 \\ < [", "",
           "<<|end|>", "<s>" * 3, "a\n<|message|>\n"]
    got = _chat(spark, *[(i, chat.POST, role, text) for i, (role, text) in enumerate(
        [("assistant", t) for t in odd] + [("<|end|>\nuser", "x")])])
    assert got["parsed"] == got["messages"] and [m["text"] for m in got["messages"]] == [*odd, "x"]
    assert got["learned"] == "".join(odd)
    assert got["text"].count("<|end|>") == len(odd) + 1 and not re.search(r"</?s>|\[/?INST\]", got["text"])


def _strongest(docs, longest, least, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    rows = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in often.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        own = []
        for p, a in often.items():
            if 100 * inside[p] < 50 * a:
                score, _, left, right = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                own.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i, p.decode(), -a, left, right, total[lang], -s)
                 for i, (s, a, p, left, right) in enumerate(sorted(own)[:most], 1)]
    return sorted(rows)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_brute_force(spark, longest):
    some = random.Random(longest)
    words = ["the", "The", "of", "été", "Été", "x-y", "new", "york", "a.b", "city,", "to\tday", " ", "or\x0bso"]
    docs = [(" ".join(some.choices(words, range(1, 14), k=60)), some.choice(["en", "fr", None])) for _ in range(60)]
    docs += [("new york city hall " * 30, "en"), (None, "en"), ("", None), (" .,\n", "de"), ("one", "de")] * 2
    frame = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, n int").repartition(3)
    got = sorted(map(tuple, collocations(frame, longest, 5, 40).collect()))
    assert got == _strongest(docs, longest, 5, 40)


def test_no_texts_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_phrases_are_scored_where_they_are(spark):
    """Short tables of parts come to the phrases, which are neither copied for each cut nor grouped again."""
    table = lambda *rows: spark.createDataFrame(rows, "words array<long>, f long, lang string")
    words = table(([1], 40, "en"), ([2], 20, "en"), ([3], 10, "en"))
    pairs, triples = table(([1, 2], 20, None), ([2, 3], 10, None)), table(([1, 2, 3], 10, None))
    scored = _scored([words, pairs, triples])
    assert sorted(map(tuple, scored.collect())) == [
        ([1, 2], "en", 20, 500_000, 40, 20), ([1, 2, 3], "en", 10, 250_000, 40, 10), ([2, 3], "en", 10, 500_000, 20, 10)]
    assert "Exchange hashpartitioning" not in scored._jdf.queryExecution().executedPlan().toString()


def test_rough_counts_take_few_bytes_and_lose_no_phrase():
    marks = np.random.default_rng(5).integers(0, 1 << SLOT_BITS, 1 << 20, dtype=np.uint64)
    packed = _packed([marks, marks[:1000], np.repeat(marks[:1], 50)], 10)
    low = {part: np.cumsum(unplaned(found[0], np.uint32)) for part, found in parts([packed], "marks")}
    first = [int(marks[0]) >> 24, int(marks[0]) & 0xFFFFFF]
    assert (low[first[0]] == first[1]).sum() == 10
    got = np.unique(np.concatenate([(np.uint64(part) << np.uint64(24)) + x for part, x in low.items()]))
    assert (got == np.unique(marks)).all()
    sent = len(pa.compress(b"".join(packed.column("marks").to_pylist()), "lz4", asbytes=True))
    assert sent < 3 * len(marks)
