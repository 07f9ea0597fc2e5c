"""Shards balance bytes and mixes reach their targets, on made-up skewed rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import pytest

from dosemart.llm.mixing import curriculum
from dosemart.llm.shards import assign_shards, write_shards

SCHEMA = "doc_id long, text string, lang string, source string"


def _rows(n=600):
    """A third of the rows are one text, and one source has most rows."""
    rng = random.Random(3)
    rows = [(None, None, None, None), (1, "", "en", "b"), (1, "", "en", "b"), (2, " \n\t", "en", None), (3, "é", None, "a")]
    for i in range(10, n):
        text = "copy of a text" if i % 3 == 0 else " ".join(["wörd"] * rng.randint(1, 60))
        rows.append((i, text, rng.choice(["en", "de"]), "hot" if i % 4 else rng.choice(["a", "b", "c", None])))
    return rows


@pytest.mark.parametrize("shards", [1, 3, 8])
def test_shards_balance_bytes(spark, shards):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS size", "'x' AS shard")
    got = assign_shards(df.repartition(7), shards).collect()
    expected = sorted(((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t, _, _ in rows), key=str)
    assert sorted(((r["doc_id"], r["size"], r["text_crc32"]) for r in got), key=str) == expected
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert set(sizes) == set(range(shards))
    assert max(sizes.values()) - min(sizes.values()) <= 0.05 * sum(sizes.values()) / shards + 2 * max(e[1] for e in expected)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_written_shards_hold_every_row(spark, tmp_path):
    df = spark.createDataFrame(_rows(), SCHEMA).selectExpr("*", "7 AS size")
    write_shards(df, str(tmp_path / "s"), 4)
    back = spark.read.parquet(str(tmp_path / "s"))
    assert {r[0] for r in back.select("_shard").distinct().collect()} == set(range(4))
    assert sorted(map(str, back.select(*df.columns).collect())) == sorted(map(str, df.collect()))


def _targets(sizes):
    """Shares by weight; whatever is above a cap goes to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        above = {s for s in open_ if unit * weight[s] > 2 * sizes[s]}
        if not above:
            return target | {s: unit * weight[s] for s in open_}
        target |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        open_ -= above
    return target


def test_mix_reaches_its_targets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "0 AS size", "0 AS turn")
    got = curriculum(df.repartition(5)).collect()
    again = curriculum(df.repartition(3)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted(((r["doc_id"], r["size"]) for r in got), key=str) == sorted(((d, words(t)) for d, t, _, _ in rows), key=str)
    sizes, source = defaultdict(int), {}
    for d, t, _, s in rows:
        sizes[s] += words(t)
        source[d] = s
    target, taken = _targets(sizes), defaultdict(int)
    for r in got:
        s = source[r["doc_id"]]
        assert r["source_size"] == sizes[s] and r["target"] == pytest.approx(target[s])
        assert 0 <= r["taken"] <= 2 * r["size"] and bool(r["taken"]) == bool(r["positions"])
        taken[s] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    first = [r["positions"][0] for r in got if r["positions"]]
    assert first == sorted(first) and 0 <= first[0] and first[-1] <= 1


def test_schedules_shape_the_order(spark):
    """A source that fades out comes earlier than one that fades in."""
    rows = [(i, "w " * 10, "en", "ab"[i % 2]) for i in range(400)]
    got = curriculum(spark.createDataFrame(rows, SCHEMA), ((2.0, 0.0), (0.0, 2.0)), share=1.0).collect()
    mean = [sum(r["positions"][0] for r in got if r["doc_id"] % 2 == k) / 200 for k in (0, 1)]
    assert mean[0] == pytest.approx(1 / 3, abs=0.01) and mean[1] == pytest.approx(2 / 3, abs=0.01)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert assign_shards(empty).count() == 0 and curriculum(empty).count() == 0
