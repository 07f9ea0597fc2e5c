"""Analyses of centres, their postcodes and the bookings that refer to them.

Bookings refer to a centre by its number written as text. Joins between
bookings and centres are always made after the bookings are reduced to one
row per (centre id, ...) group, so the large side reaching a join is no
bigger than the number of distinct centre ids and the mass centre is a
single row rather than a tenth of the table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.functions import (as_decimal_text, flag_when, left_prefix,
                                mentions, month_label, ratio)
from dosemart.operators import distinct_bookings
from dosemart.plans.datamart import PLATFORM_PATTERN
from dosemart.sources.tables import read_table

# Day used by centres_open_on_day when none is given.
DEFAULT_OPEN_DAY = "2022-01-10"


def _centre_numbers(centres: DataFrame) -> DataFrame:
    """Distinct centre numbers as text (the key bookings use)."""
    return (centres.where(F.col("gid").isNotNull())
            .select(as_decimal_text(F.col("gid")).alias("gid_text")).distinct())


def centres_without_bookings(centres: DataFrame, appointments: DataFrame) -> DataFrame:
    """Centre numbers no booking row refers to, with their distinct names."""
    referred = appointments.select(F.col("id_centre").alias("gid_text")).distinct()
    named = (centres.where(F.col("gid").isNotNull())
             .groupBy("gid")
             .agg(F.sort_array(F.collect_set("nom")).alias("names")))
    return (named.join(referred, as_decimal_text(named["gid"]) == referred["gid_text"],
                       "left_anti")
            .select("gid", "names"))


def unmatched_booking_centres(appointments: DataFrame, centres: DataFrame) -> DataFrame:
    """Booking centre ids matching no centre number: rows and bookings each."""
    per_id = (appointments.where(F.col("id_centre").isNotNull())
              .groupBy("id_centre")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("nb").alias("bookings")))
    known = _centre_numbers(centres)
    return (per_id.join(known, per_id["id_centre"] == known["gid_text"], "left_anti")
            .select("id_centre", "rows", "bookings"))


def bookings_by_centre_type_month(appointments: DataFrame, centres: DataFrame) -> DataFrame:
    """Rows and bookings per centre type and month.

    A booking counts once in each distinct type of the centres it names;
    one naming no centre counts under a NULL type.
    """
    per_centre = (distinct_bookings(appointments, "id_centre", "date_debut_semaine", "nb")
                  .groupBy("id_centre",
                           month_label(F.col("date_debut_semaine")).alias("month"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("nb").alias("s")))
    types = (centres.select(as_decimal_text(F.col("gid")).alias("gid_text"),
                            "centre_type").distinct())
    joined = per_centre.join(types, per_centre["id_centre"] == types["gid_text"], "left")
    return (joined.groupBy("centre_type", "month")
            .agg(F.sum("n").alias("rows"), F.sum("s").alias("bookings")))


def bookings_by_geo_region(appointments: DataFrame, centres: DataFrame,
                           communes: DataFrame) -> DataFrame:
    """Rows and bookings per region reached through centre postcodes.

    The three-way join is planned from the small end: centre ids are mapped
    to their distinct regions (centres x communes, both deduplicated), and
    bookings are first reduced to one row per centre id, so the mass centre
    contributes one row to the join instead of a tenth of all rows.
    """
    per_centre = (distinct_bookings(appointments, "id_centre", "nb")
                  .groupBy("id_centre")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("nb").alias("s")))
    sites = (centres.select(as_decimal_text(F.col("gid")).alias("gid_text"), "com_cp")
             .where(F.col("gid_text").isNotNull() & F.col("com_cp").isNotNull())
             .distinct())
    places = (communes.where(F.col("code_region").isNotNull())
              .select("code_postal", "code_region").distinct())
    regions = (sites.join(places, sites["com_cp"] == places["code_postal"])
               .select("gid_text", "code_region").distinct())
    joined = per_centre.join(regions, per_centre["id_centre"] == regions["gid_text"], "left")
    return (joined.groupBy("code_region")
            .agg(F.sum("n").alias("rows"), F.sum("s").alias("bookings")))


def centres_by_region_type(centres: DataFrame, communes: DataFrame) -> DataFrame:
    """Distinct centres per region (through the postcode) and centre type."""
    sites = (centres.where(F.col("gid").isNotNull())
             .select("gid", "com_cp", "centre_type").distinct())
    places = communes.select("code_postal", "nom_region").distinct()
    joined = sites.join(places, sites["com_cp"] == places["code_postal"], "left")
    return (joined.groupBy("nom_region", "centre_type")
            .agg(F.countDistinct("gid").alias("centres")))


def platform_share_by_department(centres: DataFrame, communes: DataFrame) -> DataFrame:
    """Share of centres per department that book through the main platform.

    A centre's departments are the non-NULL departments of the communes its
    postcodes match exactly; a centre uses the platform when any of its rows
    names it.
    """
    with_gid = centres.where(F.col("gid").isNotNull())
    uses = (with_gid.groupBy("gid")
            .agg(F.max(flag_when(mentions(F.col("rdv_site_web"), PLATFORM_PATTERN)))
                 .alias("platform")))
    postcodes = with_gid.where(F.col("com_cp").isNotNull()).select("gid", "com_cp").distinct()
    places = (communes.where(F.col("code_departement").isNotNull())
              .select("code_postal", "code_departement").distinct())
    located = (postcodes.join(places, postcodes["com_cp"] == places["code_postal"])
               .select("gid", "code_departement").distinct())
    return (located.join(uses, "gid")
            .groupBy("code_departement")
            .agg(F.count(F.lit(1)).alias("centres"),
                 F.sum("platform").cast("bigint").alias("platform_centres"))
            .withColumn("share", ratio(F.col("platform_centres"), F.col("centres"))))


def open_on(day: str) -> Column:
    """Whether a centres row is open on ``day``: it opened by then and has not closed before."""
    on = F.lit(_dt.date.fromisoformat(day))
    return (F.col("date_ouverture").isNotNull() & (F.col("date_ouverture") <= on)
            & (F.col("date_fermeture").isNull() | (F.col("date_fermeture") >= on)))


def centres_open_on_day(centres: DataFrame, day: str = DEFAULT_OPEN_DAY) -> DataFrame:
    """Distinct centres open on ``day``, per postcode prefix."""
    return (centres.where(open_on(day)).groupBy(left_prefix(F.col("com_cp"), 2).alias("short_cp"))
            .agg(F.countDistinct("gid").alias("open_centres")))


def centre_name_conflicts(centres: DataFrame) -> DataFrame:
    """Centre numbers carrying more than one distinct name."""
    return (centres.where(F.col("gid").isNotNull())
            .groupBy("gid")
            .agg(F.sort_array(F.collect_set("nom")).alias("names"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("names") > 1))


def postcode_class(cp):
    """The state of a centre postcode, as the geography join will see it."""
    return (F.when(cp.isNull(), "missing")
            .when(F.left(cp, F.lit(2)) == "99", "excluded")
            .when(cp.rlike(r"(?U)^\s|\s$"), "padded")
            .when(F.instr(cp, ".") > 0, "decimal")
            .when(cp.rlike("^[0-9]{1,4}$"), "short")
            .when(cp.rlike("^[0-9]{5}$"), "valid")
            .otherwise("other"))


def centres_by_postcode_quality(centres: DataFrame) -> DataFrame:
    """Centres rows counted by the state of their postcode."""
    return (centres.groupBy(postcode_class(F.col("com_cp")).alias("class"))
            .agg(F.count(F.lit(1)).alias("rows")))


def postcodes_with_two_departments(communes: DataFrame) -> DataFrame:
    """Postcodes lying in more than one department, with the departments' names."""
    return (communes.where(F.col("code_postal").isNotNull())
            .groupBy("code_postal")
            .agg(F.countDistinct("code_departement").alias("departments"),
                 F.sort_array(F.collect_set("nom_departement")).alias("names"))
            .where(F.col("departments") > 1))


def run_centres_without_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres_without_bookings(read_table(spark, tables_dir, "centres"),
                                    read_table(spark, tables_dir, "appointments"))


def run_unmatched_booking_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_booking_centres(read_table(spark, tables_dir, "appointments"),
                                     read_table(spark, tables_dir, "centres"))


def run_bookings_by_centre_type_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_by_centre_type_month(read_table(spark, tables_dir, "appointments"),
                                         read_table(spark, tables_dir, "centres"))


def run_bookings_by_geo_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_by_geo_region(read_table(spark, tables_dir, "appointments"),
                                  read_table(spark, tables_dir, "centres"),
                                  read_table(spark, tables_dir, "communes"))


def run_centres_by_region_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres_by_region_type(read_table(spark, tables_dir, "centres"),
                                  read_table(spark, tables_dir, "communes"))


def run_platform_share_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return platform_share_by_department(read_table(spark, tables_dir, "centres"),
                                        read_table(spark, tables_dir, "communes"))


def run_centres_open_on_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres_open_on_day(read_table(spark, tables_dir, "centres"))


def run_centre_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centre_name_conflicts(read_table(spark, tables_dir, "centres"))


def run_centres_by_postcode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centres_by_postcode_quality(read_table(spark, tables_dir, "centres"))


def run_postcodes_with_two_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return postcodes_with_two_departments(read_table(spark, tables_dir, "communes"))


# DuckDB statements of the same results, used by the tests.
_DISTINCT = "(SELECT DISTINCT * FROM appointments)"

CENTRES_WITHOUT_BOOKINGS_SQL = """
SELECT gid, coalesce(list_sort(list(DISTINCT nom) FILTER (WHERE nom IS NOT NULL)), CAST([] AS VARCHAR[])) AS names
FROM centres c
WHERE gid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM appointments a WHERE a.id_centre = CAST(c.gid AS VARCHAR))
GROUP BY gid
"""

UNMATCHED_BOOKING_CENTRES_SQL = """
SELECT id_centre, count(*) AS rows, CAST(sum(nb) AS BIGINT) AS bookings
FROM appointments a
WHERE id_centre IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM centres c WHERE CAST(c.gid AS VARCHAR) = a.id_centre)
GROUP BY id_centre
"""

BOOKINGS_BY_CENTRE_TYPE_MONTH_SQL = f"""
WITH t AS (SELECT DISTINCT CAST(gid AS VARCHAR) AS g, centre_type FROM centres)
SELECT t.centre_type, strftime(a.date_debut_semaine, '%Y-%m') AS month,
       count(*) AS rows, CAST(sum(a.nb) AS BIGINT) AS bookings
FROM {_DISTINCT} a LEFT JOIN t ON t.g = a.id_centre
GROUP BY 1, 2
"""

BOOKINGS_BY_GEO_REGION_SQL = f"""
WITH r AS (
  SELECT DISTINCT CAST(c.gid AS VARCHAR) AS g, m.code_region
  FROM centres c JOIN communes m ON m.code_postal = c.com_cp
  WHERE m.code_region IS NOT NULL)
SELECT r.code_region, count(*) AS rows, CAST(sum(a.nb) AS BIGINT) AS bookings
FROM {_DISTINCT} a LEFT JOIN r ON r.g = a.id_centre
GROUP BY 1
"""

CENTRES_BY_REGION_TYPE_SQL = """
SELECT m.nom_region, c.centre_type, count(DISTINCT c.gid) AS centres
FROM centres c LEFT JOIN communes m ON m.code_postal = c.com_cp
WHERE c.gid IS NOT NULL GROUP BY 1, 2
"""

PLATFORM_SHARE_BY_DEPARTMENT_SQL = """
WITH u AS (
  SELECT gid, max(CASE WHEN regexp_matches(rdv_site_web, 'doctolib') THEN 1 ELSE 0 END) AS p
  FROM centres WHERE gid IS NOT NULL GROUP BY gid),
d AS (
  SELECT DISTINCT c.gid, m.code_departement
  FROM centres c JOIN communes m ON m.code_postal = c.com_cp
  WHERE c.gid IS NOT NULL AND m.code_departement IS NOT NULL)
SELECT d.code_departement, count(*) AS centres, CAST(sum(u.p) AS BIGINT) AS platform_centres,
       CAST(sum(u.p) AS DOUBLE) / count(*) AS share
FROM d JOIN u USING (gid) GROUP BY 1
"""

CENTRES_OPEN_ON_DAY_SQL = """
SELECT left(com_cp, 2) AS short_cp, count(DISTINCT gid) AS open_centres
FROM centres
WHERE date_ouverture IS NOT NULL AND date_ouverture <= DATE '2022-01-10'
  AND (date_fermeture IS NULL OR date_fermeture >= DATE '2022-01-10')
GROUP BY 1
"""

CENTRE_NAME_CONFLICTS_SQL = """
SELECT gid, coalesce(list_sort(list(DISTINCT nom) FILTER (WHERE nom IS NOT NULL)), CAST([] AS VARCHAR[])) AS names,
       count(*) AS rows
FROM centres WHERE gid IS NOT NULL GROUP BY gid HAVING count(DISTINCT nom) > 1
"""

CENTRES_BY_POSTCODE_QUALITY_SQL = """
SELECT CASE WHEN com_cp IS NULL THEN 'missing'
            WHEN left(com_cp, 2) = '99' THEN 'excluded'
            WHEN regexp_matches(com_cp, '^\\s|\\s$') THEN 'padded'
            WHEN contains(com_cp, '.') THEN 'decimal'
            WHEN regexp_matches(com_cp, '^[0-9]{1,4}$') THEN 'short'
            WHEN regexp_matches(com_cp, '^[0-9]{5}$') THEN 'valid'
            ELSE 'other' END AS class,
       count(*) AS rows
FROM centres GROUP BY 1
"""

POSTCODES_WITH_TWO_DEPARTMENTS_SQL = """
SELECT code_postal, count(DISTINCT code_departement) AS departments,
       coalesce(list_sort(list(DISTINCT nom_departement)
                          FILTER (WHERE nom_departement IS NOT NULL)), CAST([] AS VARCHAR[]))
         AS names
FROM communes WHERE code_postal IS NOT NULL GROUP BY 1
HAVING count(DISTINCT code_departement) > 1
"""
