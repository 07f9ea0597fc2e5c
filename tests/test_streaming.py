"""Streaming jobs: incremental totals, restarts, and arrival ingest.

Booking loads and landed files here are small made-up rows.
"""

from __future__ import annotations

import datetime as dt

from dosemart.schemas import FEED_FILES_SCHEMA
from dosemart.sinks import Warehouse
from dosemart.streaming.arrival import (ArrivalIngest, ingest_csv_on_arrival,
                                        run_ingest_on_arrival)
from dosemart.streaming.weekly_bookings import (WeeklyTotals, run_streaming_weekly_bookings,
                                                run_weekly_totals)
from tests.conftest import tables

D = dt.date
BOOKINGS = "id bigint, date_debut_semaine date, nb int, execution_date date"


def test_weekly_totals_resume_without_double_counting(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    first = [(1, D(2021, 3, 1), 10, D(2021, 3, 8)), (2, D(2021, 3, 1), 5, D(2021, 3, 8)),
             (3, D(2018, 12, 31), 7, D(2021, 3, 8)), (4, None, 1, D(2021, 3, 8))]
    spark.createDataFrame(first, BOOKINGS).coalesce(1).write.parquet(f"{landing}/load1")
    totals = {r[0]: (r[1], r[2]) for r in run_weekly_totals(spark, landing, work).collect()}
    assert totals == {D(2021, 3, 1): (15, 2), D(2018, 12, 31): (7, 1), None: (1, 1)}

    # The first load arrives again, plus a new load with a late row.
    second = first + [(5, D(2021, 3, 1), None, D(2021, 3, 9)),
                      (6, D(2020, 1, 6), 3, D(2021, 3, 9))]
    spark.createDataFrame(second, BOOKINGS).coalesce(1).write.parquet(f"{landing}/load2")
    totals = {r[0]: (r[1], r[2]) for r in run_weekly_totals(spark, landing, work).collect()}
    assert totals == {D(2021, 3, 1): (15, 3), D(2018, 12, 31): (7, 1), None: (1, 1),
                      D(2020, 1, 6): (3, 1)}

    # Nothing new: the totals stay as they are.
    again = {r[0]: (r[1], r[2]) for r in run_weekly_totals(spark, landing, work).collect()}
    assert again == totals


def test_loads_in_any_order_equal_the_batch_result(spark, tmp_path):
    """Four loads, one file a batch, newest load date first; copies come in later
    batches, and each run starts a new handler."""
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    every = []
    for n, day in enumerate([28, 14, 7, 1]):
        load = [(100 * n + i, D(2021, 3, 1 + 7 * (i % 3)), i, D(2021, 3, day)) for i in range(100)]
        every += load
        copies = every[:50] if n else []
        spark.createDataFrame(load + copies, BOOKINGS).coalesce(1).write.parquet(f"{landing}/load{n}")
        got = run_weekly_totals(spark, landing, work, files_per_batch=1).collect()
        want = {}
        for _, week, nb, _ in every:
            bookings, rows = want.get(week, (0, 0))
            want[week] = (bookings + nb, rows + 1)
        assert {r[0]: (r[1], r[2]) for r in got} == want


def test_handling_a_batch_again_changes_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, D(2021, 3, 1), 10, D(2021, 3, 8)), (2, None, 5, None)], BOOKINGS)
    for _ in range(2):
        handler = WeeklyTotals(spark, str(tmp_path / "totals"))
        handler.handle(rows, 0)
        assert {tuple(r) for r in handler.totals().collect()} == {(D(2021, 3, 1), 10, 1), (None, 5, 1)}
    t = dt.datetime(2022, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
    good = (STOCK_HEADER + "01,Ain,X,Y,010000001,ARNm,12,30,2022-04-25\n").encode()
    landed = spark.createDataFrame([(1, "stock", "s/1.csv", t, good)], FEED_FILES_SCHEMA)
    for _ in range(2):
        ingest = ArrivalIngest(spark, str(tmp_path / "arrival"))
        ingest.handle(landed, 0)
        assert [tuple(r) for r in ingest.statuses().collect()] == [(1, "stock", "loaded", 1)]


def test_streams_read_tables_stored_as_folders(spark, tmp_path):
    source = tables("sf0.001")
    for name in ("appointments", "feed_files"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for run in (run_streaming_weekly_bookings, run_ingest_on_arrival):
        got, want = run(spark, str(tmp_path)), run(spark, source)
        assert got.count() == want.count() > 0
    assert {tuple(r) for r in run_streaming_weekly_bookings(spark, str(tmp_path)).collect()} == \
        {tuple(r) for r in run_streaming_weekly_bookings(spark, source).collect()}


STOCK_HEADER = ("code_departement,departement,raison_sociale,libelle_pui,finess,"
                "type_de_vaccin,nb_ucd,nb_doses,date\n")


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, FEED_FILES_SCHEMA).coalesce(1) \
        .write.parquet(f"{landing}/{name}")


def test_files_read_in_any_order_end_alike(spark, tmp_path):
    """Twenty snapshots, read a few at a time and newest first, against all at once."""
    t = dt.datetime(2022, 5, 1, 8, 0, tzinfo=dt.timezone.utc)
    # Every third text returns, so that what lies between two equal files decides on the second.
    body = lambda i: f"01,Ain,X,Y,01000000{i * i % 3},ARNm,{'x' if i % 7 == 3 else 1},2,2022-04-25\n"
    files = [(i, "stock", f"s/{i}.csv", t + dt.timedelta(days=i), (STOCK_HEADER + body(i)).encode()) for i in range(20)]
    ends = []
    for name, order in (("one", [range(20)]), ("many", [range(19, 12, -1), range(0, 13, 2), range(1, 13, 2)])):
        ingest = ArrivalIngest(spark, str(tmp_path / name))
        for number, part in enumerate(order):
            ingest.handle(spark.createDataFrame([files[i] for i in part], FEED_FILES_SCHEMA), number)
        ends.append((sorted(map(tuple, ingest.statuses().collect())),
                     [tuple(r) for r in ingest.warehouse.read("stock").collect()]))
    assert ends[0] == ends[1]
    assert {r[2] for r in ends[0][0]} == {"loaded", "unchanged", "rejected"}


def test_a_batch_writes_few_files_for_many_load_dates(spark, tmp_path):
    rows = [(i, D(2021, 3, 1), 1, D(2021, 1, 1) + dt.timedelta(days=i % 90)) for i in range(2000)]
    handler = WeeklyTotals(spark, str(tmp_path))
    handler.handle(spark.createDataFrame(rows, BOOKINGS).repartition(16), 0)
    assert len(list((tmp_path / "rows").rglob("*.parquet"))) <= 6
    assert [tuple(r) for r in handler.totals().collect()] == [(D(2021, 3, 1), 2000, 2000)]


def test_csv_folder_ingest(spark, tmp_path):
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    (landing / "stock").mkdir(parents=True)
    (landing / "stock" / "day1.csv").write_bytes(
        (STOCK_HEADER + "01,Ain,X,Y,010000001,ARNm,12,30,2022-04-25\n").encode())
    first = [(r["feed"], r["status"]) for r in
             ingest_csv_on_arrival(spark, str(landing), work).collect()]
    assert first == [("stock", "loaded")]
    (landing / "stock" / "day2.csv").write_bytes(b"not,a\nstock,file\n")
    again = sorted(r["status"] for r in ingest_csv_on_arrival(spark, str(landing), work).collect())
    assert again == ["loaded", "rejected"]
    rows = Warehouse(spark, f"{work}/tables").read("stock").collect()
    assert [(r["finess"], r["nb_doses"]) for r in rows] == [("010000001", 30)]
