"""Range-partitioned ordered scans agree with a plain per-key scan.

The rows are made up: one key holds most of them, as a feed with very many
files would, and some values repeat or are NULL.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from dosemart.operators import (add_row_id, drop_index_column, max_before,
                                previous_value, stamp_execution_date, total_before)


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(400):
        key = "big" if i % 10 else rng.choice(["a", "b", None])
        value = None if i % 37 == 0 else rng.randint(0, 20)
        rows.append((key, rng.randint(0, 50), i, value))
    return rows


def _expected(rows):
    prev, top = {}, {}
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2]))
        best = None
        for j, r in enumerate(items):
            prev[r[2]] = items[j - 1][3] if j else None
            top[r[2]] = best
            if r[3] is not None:
                best = r[3] if best is None else max(best, r[3])
    return prev, top


def test_previous_value_and_max_before(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t int, i int, v int")
    want_prev, want_top = _expected(rows)
    for ranges in (1, 3, 16):
        got = previous_value(df, ["k"], ["t", "i"], "v", "p", ranges=ranges).collect()
        assert {r["i"]: r["p"] for r in got} == want_prev
        got = max_before(df, ["k"], ["t", "i"], "v", "m", ranges=ranges).collect()
        assert {r["i"]: r["m"] for r in got} == want_top


def test_row_ids_are_gap_free_under_any_split(spark, tmp_path):
    rows = [(i, f"r{i}") for i in range(1000)]
    df = spark.createDataFrame(rows, "k int, v string")
    for parts in (1, 7, 32):
        got = add_row_id(df.repartition(parts), order=["k"]).collect()
        assert sorted((r["id"], r["k"]) for r in got) == [(i + 1, i) for i in range(1000)]
    # Current order across partitions: a CSV read keeps file order.
    path = tmp_path / "f.csv"
    path.write_text("v\n" + "\n".join(f"line{i}" for i in range(500)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        csv = spark.read.option("header", True).csv(str(path))
        assert csv.rdd.getNumPartitions() > 1
        got = [(r["id"], r["v"]) for r in add_row_id(csv).collect()]
        assert sorted(got) == [(i + 1, f"line{i}") for i in range(500)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("conf", [{}, {"spark.sql.files.maxPartitionBytes": "2m",
                                       "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m"}])
def test_two_million_rows_match_a_plain_window(spark, tmp_path, conf):
    """Range boundaries are sampled, which shows only on data too large to
    sample whole; nine tenths of these rows share one key."""
    path = str(tmp_path / "rows")
    (spark.range(2_000_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(F.lit(99)).alias("k"),
        F.xxhash64("id").alias("t"), F.col("id").alias("i"),
        F.pmod(F.hash("id"), F.lit(1000)).alias("v")).write.parquet(path))
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        df = spark.read.parquet(path)
        w = Window.partitionBy("k").orderBy("t", "i")
        earlier = w.rowsBetween(Window.unboundedPreceding, -1)
        plain = df.select("i", F.lag("v").over(w).alias("p"), F.max("v").over(earlier).alias("m"),
                          F.coalesce(F.sum("v").over(earlier), F.lit(0)).alias("s"))
        args = (df, ["k"], ["t", "i"], "v")
        for name, got in (("p", previous_value(*args, "got")), ("m", max_before(*args, "got")),
                          ("s", total_before(*args, "got"))):
            both = got.join(plain, "i")
            assert both.count() == 2_000_000
            assert both.filter(~F.col("got").eqNullSafe(F.col(name))).count() == 0
        ids = add_row_id(df.select("i"), order=["i"])
        assert ids.filter(F.col("id") == F.col("i") + 1).count() == 2_000_000
    finally:
        for key in conf:
            spark.conf.unset(key)


def test_row_id_refuses_existing_column(spark):
    with pytest.raises(ValueError):
        add_row_id(spark.createDataFrame([(1,)], "id int"))


def test_stamp_and_index_column(spark):
    df = spark.createDataFrame([(0, "x", "old")], "_c0 int, a string, execution_date string")
    out = stamp_execution_date(drop_index_column(df),
                               dt.datetime(2022, 1, 2, 3, 4, 5, 999999))
    assert out.columns == ["a", "execution_date"]
    assert [tuple(r) for r in out.collect()] == [("x", "2022-01-02 03:04:05")]
