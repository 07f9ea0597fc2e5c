"""Forecasts, column profiles, and marts and loads that replace their tables.

The small tables here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from dosemart.plans import feeds, planning, profile
from dosemart.sinks import Warehouse
from dosemart.sources.tables import read_table
from tests.conftest import tables

MONDAY = dt.date(2022, 1, 10)


def test_forecast_beats_last_week_and_never_looks_ahead(spark):
    bookings = read_table(spark, tables("sf0.01"), "appointments")
    rows = planning.forecast_bookings_by_department(bookings, "2021-12-27").collect()
    booked = {(r["departement"], r["week"]): r["bookings"] for r in rows}
    rows = [r for r in rows if r["week"] >= dt.date(2022, 1, 3)]
    error = sum(abs(r["forecast"] - r["bookings"]) for r in rows)
    naive = sum(abs(booked[r["departement"], r["week"] - dt.timedelta(7)] - r["bookings"]) for r in rows)
    assert error <= 0.95 * naive
    changed = bookings.withColumn("nb", F.when(F.col("date_debut_semaine") < "2022-06-06", F.col("nb"))
                                  .otherwise(F.col("nb") * 10))
    early = lambda found: {(r["departement"], r["week"]): r["forecast"] for r in found
                           if r["week"] <= dt.date(2022, 6, 6)}
    assert early(planning.forecast_bookings_by_department(changed).collect()) == early(
        planning.forecast_bookings_by_department(bookings).collect())


def test_forecast_covers_every_week_with_bookings(spark):
    days = [dt.date(2020, 3, 2), dt.date(2024, 6, 3), dt.date(2202, 1, 4)]
    rows = [(i, "75", day, 4) for i, day in enumerate(days)]
    bookings = spark.createDataFrame(rows, "id long, departement string, date_debut_semaine date, nb int")
    found = {r["week"]: r["bookings"] for r in planning.forecast_bookings_by_department(bookings, None, None).collect()}
    assert (min(found), max(found), len(found)) == (days[0], days[1], (days[1] - days[0]).days // 7 + 1)
    assert sum(found.values()) == 8
    assert planning.forecast_bookings_by_department(bookings.where("id = 2"), None, None).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_profiles_are_near_exact_counts(spark, folder):
    for r in profile.run_profile_base_tables(spark, tables(folder)).collect():
        column = f'"{r["column_name"]}"'
        longest = f"max(length({column}))" if r["longest"] is not None else "NULL"
        exact = duckdb.sql(f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}), {longest} "
                           f"FROM '{tables(folder)}/{r['table_name']}.parquet'").fetchall()[0]
        assert (r["rows"], r["nulls"], r["longest"]) == (exact[0], exact[1], exact[3])
        assert abs(r["distinct_values"] - exact[2]) <= 0.1 * exact[2]


def test_load_replaces_the_table_only_with_a_file_that_loads(spark, tmp_path):
    head = "code_departement,departement,raison_sociale,libelle_pui,finess,type_de_vaccin,nb_ucd,nb_doses,date\n"
    line = "01,Ain,A,B,010,X,1,{},2022-01-10\n"
    landed = [(1, head + line.format(6)), (2, head + line.format("six")), (3, head), (4, head + line.format(7) * 2)]
    files = spark.createDataFrame(
        [(i, "stock", f"/landing/stock/{i}.csv", dt.datetime(2022, 1, i, 12), bytearray(text.encode()))
         for i, text in landed], read_table(spark, tables("sf0.001"), "feed_files").select(
             "file_id", "feed", "path", "landed_at", "content").schema)
    warehouse = Warehouse(spark, str(tmp_path))
    doses = lambda upto, least=1: [r["nb_doses"] for r in feeds.load_feed_table(
        files.where(F.col("file_id").between(least, upto)), "stock", warehouse).collect()]
    assert doses(1) == [6]
    assert doses(3, 2) == [6]
    failed = {r["path"]: r["reason"] for r in warehouse.read("stock_failures").collect()}
    assert failed == {"/landing/stock/2.csv": "bad_value", "/landing/stock/3.csv": "no_data_row"}
    assert doses(4) == [7, 7]


def test_append_keeps_repeated_rows(spark, tmp_path):
    warehouse, rows = Warehouse(spark, str(tmp_path)), spark.createDataFrame([(1,)], "x int")
    warehouse.append(rows, "t")
    warehouse.append(rows, "t")
    assert [r["x"] for r in warehouse.read("t").collect()] == [1, 1]
