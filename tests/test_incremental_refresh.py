"""The incremental refresh: its log, its ledger across starts, and its published sets.

Landed files here are the test tables or small made-up rows.
"""

from __future__ import annotations

import datetime as dt

import pytest

from dosemart.plans import incremental
from dosemart.plans.incremental import IncrementalRefresh
from dosemart.schemas import FEED_FILES_SCHEMA, FEEDS
from dosemart.streaming.arrival import run_ingest_on_arrival
from tests.conftest import tables

T = dt.datetime(2022, 5, 1, 8, 0, tzinfo=dt.timezone.utc)


def _file(number, feed, day, *records):
    """A landed file with one record for each dict of column values."""
    names = FEEDS[feed].column_names
    lines = [",".join(names)] + [",".join(str(r.get(n, "")) for n in names) for r in records]
    return number, feed, f"{feed}/{number}.csv", T + dt.timedelta(days=day), "\n".join(lines).encode()


def _landed(spark, *files):
    return spark.createDataFrame(files, FEED_FILES_SCHEMA)


def _log(refresh):
    return sorted((r["run_date"].day, r["mart"], r["sources"], r["status"]) for r in refresh.log().collect())


CENTRE, OTHER = {"gid": 1, "nom": "a", "com_cp": "01000"}, {"gid": 2, "nom": "b", "com_cp": "01000"}
PLACE = {"code_postal": "01000", "nom_departement": "Ain"}
BOOKED = {"id_centre": "1", "departement": "01", "date_debut_semaine": "2022-05-02", "nb": 4}
HELD = {"id_centre": "1", "code_departement": "01", "date_debut_semaine": "2022-05-02", "doses_allouees": "6", "rdv_pris": "5"}


def _jobs(spark):
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)


def test_many_days_take_no_more_jobs_than_few(spark, tmp_path):
    took = []
    for days in (3, 12):
        refresh = IncrementalRefresh(spark, str(tmp_path / str(days)))
        files = [_file(day + 1, "centres", day, CENTRE | {"nom": f"name {day}"}) for day in range(days)]
        before = _jobs(spark)
        refresh.start(_landed(spark, _file(100, "geo", 0, PLACE), *files))
        took.append(_jobs(spark) - before)
        assert refresh.log().count() == 2 * days
    assert took[1] <= took[0] + 3
