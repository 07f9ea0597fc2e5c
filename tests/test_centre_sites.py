"""Nearest centres, merged records and centre history agree with plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from dosemart.plans import centre_sites
from dosemart.schemas import CENTRES
from tests.conftest import tables


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _check_nearest(spark, places, sites):
    """places: id -> (lat, lon); sites: (gid, lat, lon, opened)."""
    communes = spark.createDataFrame([(i, "c", "p", *x) for i, x in places.items()] * 2,
                                     "id long, code_commune_insee string, code_postal string, latitude double, longitude double")
    day = dt.date(2022, 1, 10)
    centres = spark.createDataFrame(
        [(g, lat, lon, day + dt.timedelta(days=0 if is_open else 1), None) for g, lat, lon, is_open in sites],
        "gid long, lat_coor1 double, long_coor1 double, date_ouverture date, date_fermeture date")
    got = {r["id"]: (r["gid"], r["distance_km"]) for r in
           centre_sites.nearest_open_centre(communes, centres).collect()}
    there = [(g, (lat, lon)) for g, lat, lon, is_open in sites if is_open and None not in (g, lat, lon)]
    known = {i: x for i, x in places.items() if None not in x and not any(map(math.isnan, x))}
    assert got.keys() == known.keys()
    for i, place in known.items():
        if not there:
            assert got[i] == (None, None)
            continue
        away = {g: _km(place, x) for g, x in there}
        least = min(away.values())
        assert got[i][1] == pytest.approx(least, abs=1e-6)
        assert got[i][0] in {g for g, d in away.items() if d < least + 1e-6}


def test_nearest_centre_near_the_date_line_and_the_poles(spark):
    some = random.Random(3)
    places = {1: (0.0, 179.99), 2: (89.9, 10.0), 3: (-90.0, 0.0), 4: (48.85, 2.35), 5: (None, 2.0), 6: (float("nan"), 1.0)}
    places |= {10 + i: (some.uniform(-90, 90), some.uniform(-180, 180)) for i in range(60)}
    sites = [(1, 0.0, -179.99, True), (2, 89.9, -170.0, True), (3, 48.85, 2.35, False), (4, 48.9, 2.3, True), (5, None, 2.0, True)]
    sites += [(100 + i, some.gauss(48, 1), some.gauss(2, 1), i % 3 > 0) for i in range(80)]
    _check_nearest(spark, places, sites)


def test_equally_near_centres_give_the_smallest_number(spark):
    centres = [(9, 10.0, 20.0, True), (7, 10.0, 20.0, True), (8, 10.0, 20.0, True)]
    _check_nearest(spark, {1: (10.0, 21.0)}, centres)
    communes = spark.createDataFrame([(1, "c", "p", 10.0, 21.0)], "id long, code_commune_insee string,"
                                     " code_postal string, latitude double, longitude double")
    frame = spark.createDataFrame(centres, "gid long, lat_coor1 double, long_coor1 double, x boolean").select(
        "*", F.lit("2021-01-01").cast("date").alias("date_ouverture"), F.lit(None).cast("date").alias("date_fermeture"))
    assert centre_sites.nearest_open_centre(communes, frame).first()["gid"] == 7


def test_without_an_open_centre_nothing_is_near(spark):
    _check_nearest(spark, {1: (1.0, 2.0)}, [(1, 1.0, 2.0, False)])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_centre_of_the_tables(spark, folder):
    path = tables(folder)
    communes = spark.read.parquet(f"{path}/communes.parquet").select("id", "latitude", "longitude").distinct().collect()
    centres = spark.read.parquet(f"{path}/centres.parquet").where(
        "date_ouverture <= '2022-01-10' and (date_fermeture is null or date_fermeture >= '2022-01-10')"
        " and gid is not null and lat_coor1 is not null and long_coor1 is not null").collect()
    there = [(c["gid"], (float(c["lat_coor1"]), float(c["long_coor1"]))) for c in centres]
    got = {r["id"]: r for r in centre_sites.run_nearest_open_centre(spark, path).collect()}
    known = [c for c in communes if None not in (c["latitude"], c["longitude"])]
    assert len(got) == len(known)
    for c in known:
        least = min(_km((c["latitude"], c["longitude"]), x) for _, x in there)
        assert got[c["id"]]["distance_km"] == pytest.approx(least, abs=1e-6)


def _shares(communes, centres, allocations, radius):
    """communes: (id, lat, lon); centres: (id, gid, lat, lon); allocations: (id_centre, doses)."""
    there = {i: (lat, lon) for i, lat, lon in communes if None not in (lat, lon) and not math.isnan(lat + lon)}
    sites = {gid: (lat, lon) for _, gid, lat, lon in sorted(centres, key=lambda c: c[0]) if None not in (gid, lat, lon)}
    count, doses = dict.fromkeys(there, 0), dict.fromkeys(there, 0.0)
    for gid, site in sites.items():
        near = [i for i, place in there.items() if _km(place, site) <= radius]
        given = sum(int(d) for c, d in allocations if c == str(gid) and d and re.fullmatch(r"\s*[+-]?[0-9]+\s*", d))
        for i in near:
            count[i] += 1
            doses[i] += given / len(near)
    return {i: (count[i], pytest.approx(doses[i])) for i in there}


def test_doses_are_shared_among_the_communes_around(spark):
    some = random.Random(5)
    communes = [(i, some.gauss(48, 0.4), some.gauss(2, 0.4)) for i in range(80)]
    communes += [(90, 48.0, 2.0), (91, 48.0, 2.0), (92, None, 2.0), (93, 0.0, 179.95), (94, 60.0, 60.0), (95, float("nan"), 1.0)]
    centres = [(i, i // 2, some.gauss(48, 0.4), some.gauss(2, 0.4)) for i in range(80)]
    centres += [(90, 70, 0.0, -179.95), (91, 70, None, 1.0), (92, None, 48.0, 2.0), (93, 71, 48.0, 2.0), (94, 72, 48.0, 2.0)]
    given = [(str(i % 75), some.choice(["12", " +7 ", "x", None, "1.5", "600"])) for i in range(400)] + [("070", "9")]
    frames = (spark.createDataFrame([(i, "c", lat, lon) for i, lat, lon in communes] * 2,
                                    "id long, code_commune_insee string, latitude double, longitude double"),
              spark.createDataFrame(centres, "id long, gid long, lat_coor1 double, long_coor1 double"),
              spark.createDataFrame(given, "id_centre string, doses_allouees string"))
    got = {r["id"]: (r["centres"], r["doses"]) for r in centre_sites.dose_access_by_commune(*frames).collect()}
    assert got == _shares(communes, centres, given, 30)
    assert got[93][0] == 1 and got[94] == (0, 0.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shared_doses_of_the_tables(spark, folder):
    def rows(name, *columns):
        return [tuple(float(v) if isinstance(v, decimal.Decimal) else v for v in r)
                for r in spark.read.parquet(f"{tables(folder)}/{name}.parquet").select(*columns).distinct().collect()]

    given = [r[1:] for r in rows("allocations", "id", "id_centre", "doses_allouees")]
    want = _shares(rows("communes", "id", "latitude", "longitude"), rows("centres", "id", "gid", "lat_coor1", "long_coor1"), given, 30)
    got = {r["id"]: (r["centres"], r["doses"]) for r in centre_sites.run_dose_access_by_commune(spark, tables(folder)).collect()}
    assert got == want


def _merged(rows):
    """Union-find over (id, gid, nom, com_cp)."""
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    seen = {}
    for i, gid, name, cp in rows:
        keys = [("gid", gid)] if gid is not None else []
        if name is not None and cp is not None:
            while "  " in name:
                name = name.replace("  ", " ")
            keys.append((name.lower().strip(" "), cp))
        for key in keys:
            root[find(i)] = find(seen.setdefault(key, i))
    groups = {}
    for r in rows:
        groups.setdefault(find(r[0]), []).append(r[0])
    return sorted((r[0], r[1], min(groups[find(r[0])]), len(groups[find(r[0])])) for r in rows)


def _check_merge(spark, rows):
    frame = spark.createDataFrame(rows, "id long, gid long, nom string, com_cp string").repartition(5)
    assert sorted(map(tuple, centre_sites.merge_centre_records(frame).collect())) == _merged(rows)


def test_records_merge_along_a_chain(spark):
    # Record i shares its number with i + 1, and its name with i - 1.
    _check_merge(spark, [(i, i // 2, f"Centre  {(i + 1) // 2} ", "75001") for i in range(300)])


def test_one_huge_group_and_odd_records(spark):
    rows = [(i, 1, None, None) for i in range(2000)]
    rows += [(3000, None, "ÉCOLE du  Port", "13001"), (3001, None, " école du port", "13001"),
             (3002, 5, "école du port", "13002"), (3003, None, None, "13001"), (3004, None, "x", None)]
    _check_merge(spark, rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_records_of_the_tables(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{tables(folder)}/centres.parquet")
            .select("id", "gid", "nom", "com_cp").collect()]
    assert sorted(map(tuple, centre_sites.run_merge_centre_records(spark, tables(folder)).collect())) == _merged(rows)


def test_history_of_a_centre_that_goes_and_comes_back(spark):
    def record(gid, name, cp="75001", site=None):
        fields = dict.fromkeys(CENTRES.column_names) | {"gid": gid, "nom": name, "com_cp": cp, "rdv_site_web": site}
        return list(fields.values())

    days = [[record("1", "a"), record("2", "x")], [record("1", "a"), record("2", "x")], [record("2", "y")],
            [record("1", "a"), record("2", "y")], [record("1", "b"), record("1", "a"), record(None, "z"), record("2", "x")]]
    rows = [(dt.date(2022, 1, 1 + 2 * d), n + 1, fields) for d, day in enumerate(days) for n, fields in enumerate(day)]
    rows.append((dt.date(2022, 1, 4), 1, ["1", "other layout"]))
    frame = spark.createDataFrame(rows, "execution_date date, row_no long, fields array<string>")
    got = sorted((r["gid"], r["nom"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
                 for r in centre_sites.centre_history(frame).collect())
    assert got == [("1", "a", 1, 5), ("1", "a", 7, None), ("2", "x", 1, 5), ("2", "x", 9, None), ("2", "y", 5, 9)]
