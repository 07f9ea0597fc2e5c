"""Hand-worked cases for the calendar, dimensions and both facts.

The small tables below are made up for the test; expected rows were worked
out by hand from the definitions.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

D = dt.date


@pytest.fixture(scope="module")
def inputs(spark):
    centres = spark.createDataFrame([
        (1, "Alpha", "75001", "Paris", "https://doctolib.example/a"),
        (2, "Beta", "69001.0", "Lyon", "https://Doctolib.example/b"),
        (3, "Gamma", "99999", "Ailleurs", None),
        (4, "Delta", None, "Inconnue", "https://other.example/d"),
        (5, "Epsilon", "05110", "Claret", None),
    ], "gid bigint, nom string, com_cp string, com_nom string, rdv_site_web string")
    communes = spark.createDataFrame([
        ("75001", "Paris", "IDF"), ("75001", "Paris", "IDF"), ("69001", "Rhône", "ARA"),
        ("05110", "Hautes-Alpes", "PACA"), ("05110", "Alpes-de-Haute-Provence", "PACA"),
    ], "code_postal string, nom_departement string, nom_region string")
    appointments = spark.createDataFrame([
        ("1", "Alpha", "75", D(2021, 3, 1), 10), ("1", "Alpha", "75", D(2021, 3, 1), 10),
        ("1", "Alpha", "75", D(2021, 3, 8), 20), ("2", "Beta", "69", D(2018, 12, 31), 5),
        ("2", "Beta", "69", D(2026, 1, 5), 7), ("02", "Beta", "69", D(2021, 3, 1), None),
    ], "id_centre string, nom_centre string, departement string, "
       "date_debut_semaine date, nb int")
    allocations = spark.createDataFrame([
        ("1", "75", D(2021, 3, 1), "100", "15"), ("1", "75", D(2021, 3, 1), "100", "15"),
        ("1", "75", D(2021, 3, 1), "50", "4"), ("2", "69", D(2026, 1, 5), "8", "9"),
        ("7", "13", D(2021, 3, 1), "1", "1"),
    ], "id_centre string, code_departement string, date_debut_semaine date, "
       "doses_allouees string, rdv_pris string")
    return centres, communes, appointments, allocations


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_centres_without_bookings_and_unmatched_ids(spark, inputs):
    from dosemart.plans.centres import centres_without_bookings, unmatched_booking_centres
    centres, _, appointments, _ = inputs
    extra = spark.createDataFrame([(5, "Epsilon annexe", None, None, None),
                                   (6, None, None, None, None)], centres.schema)
    got = sorted((r["gid"], list(r["names"]))
                 for r in centres_without_bookings(centres.unionByName(extra),
                                                   appointments).collect())
    assert got == [(3, ["Gamma"]), (4, ["Delta"]), (5, ["Epsilon", "Epsilon annexe"]),
                   (6, [])]
    unmatched = [tuple(r) for r in unmatched_booking_centres(appointments, centres).collect()]
    assert unmatched == [("02", 1, None)]
