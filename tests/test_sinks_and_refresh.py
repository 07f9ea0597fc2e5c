"""Table replacement, archives, CSV export and the daily refresh.

The small tables here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from dosemart.plans.exports import csv_round_trip
from dosemart.sinks import Warehouse, archive_snapshots
from tests.conftest import tables


def test_failed_replacement_keeps_previous_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.replace(spark.createDataFrame([(1,)], "x int"), "t")
    broken = spark.createDataFrame([("a",)], "s string").select(
        F.raise_error(F.lit("boom")).cast("int").alias("x"))
    with pytest.raises(Exception, match="boom"):
        wh.replace(broken, "t")
    assert [r["x"] for r in wh.read("t").collect()] == [1]
    assert wh.create_if_absent(spark.createDataFrame([(2,)], "x int"), "t") is False


def test_archive_rerun_replaces_only_its_dates(spark, tmp_path):
    path = str(tmp_path / "archive")
    d1, d2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)
    schema = "feed string, execution_date date, row_no bigint, fields array<string>"
    archive_snapshots(spark.createDataFrame([("geo", d1, 1, ["a"]), ("geo", d2, 1, ["b"])],
                                            schema), path)
    archive_snapshots(spark.createDataFrame([("geo", d2, 1, ["c"])], schema), path)
    archive_snapshots(spark.createDataFrame([("geo", d2, 1, ["c"])], schema), path)
    rows = sorted((r["execution_date"], list(r["fields"]))
                  for r in spark.read.parquet(path).collect())
    assert rows == [(d1, ["a"]), (d2, ["c"])]


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    awkward = ["  padded  ", 'say "hi"', "a,b", "two\nlines", "cr\r\nlf", "Rhône œuvre €",
               None, "#hash", "\\back"]
    rows = [(i, text, decimal.Decimal("48.856614000000000001"),
             dt.datetime(2022, 1, 2, 3, 4, 5, 678901), dt.date(2022, 1, 2), i % 2 == 0)
            for i, text in enumerate(awkward)]
    df = spark.createDataFrame(rows, "id bigint, txt string, d decimal(38,18), "
                                     "ts timestamp_ntz, day date, flag boolean")
    back = csv_round_trip(df, str(tmp_path / "csv"))
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(),
                                                                   key=lambda r: r["id"])


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
