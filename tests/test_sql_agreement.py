"""Each query with a DuckDB statement gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from dosemart.plans import (bookings, centres
                            )
from dosemart.streaming import weekly_bookings
from tests.conftest import tables
from tests.oracle import assert_matches_sql


def test_streaming_totals_match_duckdb(spark):
    path = tables("odd")
    df = weekly_bookings.run_streaming_weekly_bookings(spark, path)
    assert_matches_sql(df, weekly_bookings.STREAMING_WEEKLY_BOOKINGS_SQL, path)


def test_unique_bookings_feed_the_analyses(spark, tmp_path):
    import contextlib
    import io

    path = tables("odd")
    assert_matches_sql(bookings.run_unique_bookings(spark, path),
                       bookings.UNIQUE_BOOKINGS_SQL, path)
    target = str(tmp_path / "unique")
    raw = spark.read.parquet(f"{path}/appointments.parquet")
    bookings.write_unique_bookings(raw, target)
    # Rewriting one load date replaces only that partition.
    one_day = raw.select("execution_date").where("execution_date IS NOT NULL").first()[0]
    bookings.write_unique_bookings(raw.where(raw.execution_date == one_day), target)
    unique = spark.read.parquet(target)
    assert unique.count() == raw.distinct().count()
    result = bookings.bookings_by_department_week(unique)
    assert_matches_sql(result, bookings.BOOKINGS_BY_DEPARTMENT_WEEK_SQL, path)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        result.explain()
    assert "REPARTITION_BY_COL" not in out.getvalue()
