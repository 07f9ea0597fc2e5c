"""Physical plans stay in the JVM and never funnel table rows into one task."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from dosemart.operators import relational
from dosemart.plans import allocations, bookings, centres, coverage, stock
from dosemart.sources.tables import read_table
from tests.conftest import tables

QUERIES = [
    (bookings, ["bookings_by_department_week", "bookings_by_region_month",
                "bookings_by_dose_rank_week", "top_centres_by_bookings", "centre_booking_span",
                "cumulative_bookings_by_centre", "booking_week_over_week_change",
                "booster_share_by_region_month", "approx_distinct_centres_per_week",
                "approx_booking_quantiles_by_department", "load_volume_by_run_date",
                "late_appointment_rows", "duplicate_appointment_rows", "booking_revisions"]),
    (centres, ["centres_without_bookings", "unmatched_booking_centres",
               "bookings_by_centre_type_month", "bookings_by_geo_region",
               "centres_by_region_type", "platform_share_by_department",
               "centres_open_on_day", "centre_name_conflicts", "centres_by_postcode_quality",
               "postcodes_with_two_departments"]),
    (allocations, ["conflicting_allocations", "fill_rate_by_region_week",
                   "allocations_without_bookings", "overbooked_centre_weeks",
                   "doses_vs_bookings_by_department_month", "centre_utilisation_by_month"]),
    (stock, ["stock_by_department_vaccine_week", "latest_stock_per_pharmacy",
             "stock_vs_allocations_by_department_week"]),
    (coverage, ["coverage_rates_typed", "coverage_latest_by_department_age",
                "coverage_weekly_first_doses_by_region",
                "coverage_vs_bookings_by_department_week"]),
]
CASES = [(m, n) for m, names in QUERIES for n in names]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF", "AggregateInPandas")
# The top-k ranking numbers its 10 rows in one partition after the limit.
SMALL_GLOBAL = {"top_centres_by_bookings"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_a_task_compares_a_bounded_number_of_bookings(spark, monkeypatch):
    monkeypatch.setattr(relational, "BOOKINGS_PER_TASK", 100)
    rows = spark.range(5000).selectExpr("id", "1 AS nb")
    once = relational.distinct_bookings(rows.union(rows), "nb")
    assert once.count() == 5000
    held = once.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held <= 100
