"""Approximate queries stay within their stated error of brute-force answers."""

from __future__ import annotations

import pyarrow.parquet as pq

from dosemart.plans import bookings
from tests.conftest import tables


def _appointments(folder):
    return pq.read_table(f"{tables(folder)}/appointments.parquet").to_pylist()


def test_distinct_centres_within_five_percent(spark):
    for folder in ("sf0.01", "odd"):
        exact: dict = {}
        for r in _appointments(folder):
            if r["id_centre"] is not None:
                exact.setdefault(r["date_debut_semaine"], set()).add(r["id_centre"])
        got = bookings.run_approx_distinct_centres_per_week(spark, tables(folder)).collect()
        for row in got:
            want = len(exact.get(row["date_debut_semaine"], ()))
            assert abs(row["centres"] - want) <= 0.05 * want, (row, want)


def test_quantiles_within_rank_error(spark):
    rows = {}
    for r in _appointments("odd"):
        rows[r["id"]] = r
    by_dep: dict = {}
    for r in rows.values():
        if r["nb"] is not None:
            by_dep.setdefault(r["departement"], []).append(r["nb"])
    got = bookings.run_approx_booking_quantiles_by_department(spark, tables("odd")).collect()
    assert len(got) == len(by_dep)
    for row in got:
        values = by_dep[row["departement"]]
        n = len(values)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n, (q, v)
