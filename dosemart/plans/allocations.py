"""Analyses of allocated doses, alone and against bookings.

Allocation measures arrive as text; these analyses read them leniently
(surrounding spaces and a sign allowed, anything else ignored), unlike the
monitoring fact, which fails on unreadable text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.functions import int_or_null, month_label, ratio
from dosemart.operators import distinct_bookings
from dosemart.sources.tables import read_table

ALLOCATION_KEYS = ["id_centre", "date_debut_semaine", "code_departement"]


def conflicting_allocations(allocations: DataFrame) -> DataFrame:
    """Centre-weeks holding more than one distinct (doses, planned) text pair."""
    pairs = F.struct(F.col("doses_allouees"), F.col("rdv_pris"))
    return (allocations.groupBy(*ALLOCATION_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(pairs).alias("pairs"))
            .where(F.col("pairs") > 1))


def fill_rate_by_region_week(allocations: DataFrame) -> DataFrame:
    """Planned appointments as a share of allocated doses per region and week."""
    doses = int_or_null(F.col("doses_allouees"))
    planned = int_or_null(F.col("rdv_pris"))
    readable = (allocations
                .where(F.col("code_region").isNotNull()
                       & F.col("date_debut_semaine").isNotNull())
                .select("code_region", "date_debut_semaine",
                        doses.alias("d"), planned.alias("p"))
                .where(F.col("d").isNotNull() & F.col("p").isNotNull()))
    return (readable.groupBy("code_region", "date_debut_semaine")
            .agg(F.sum("d").alias("doses"), F.sum("p").alias("planned"))
            .withColumn("fill_rate",
                        F.when(F.col("doses") != 0,
                               F.col("planned").cast("double") / F.col("doses"))))


def allocations_without_bookings(allocations: DataFrame, appointments: DataFrame) -> DataFrame:
    """Allocated centre-weeks that no booking row matches."""
    booked = (appointments.select(
        "date_debut_semaine", "id_centre",
        F.col("departement").alias("code_departement")).distinct())
    unbooked = allocations.join(
        booked,
        (allocations["date_debut_semaine"] == booked["date_debut_semaine"])
        & (allocations["id_centre"] == booked["id_centre"])
        & (allocations["code_departement"] == booked["code_departement"]),
        "left_anti")
    return (unbooked.groupBy("date_debut_semaine", "id_centre", "code_departement")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(int_or_null(F.col("doses_allouees"))).alias("doses")))


def _booked_centre_weeks(appointments: DataFrame) -> DataFrame:
    return (distinct_bookings(appointments, "id_centre", "departement",
                              "date_debut_semaine", "nb")
            .groupBy("id_centre", "departement", "date_debut_semaine")
            .agg(F.sum("nb").alias("bookings")))


def booked_and_allocated(appointments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Bookings beside allocated doses for each centre-week that has both."""
    booked = _booked_centre_weeks(appointments).where(F.col("bookings").isNotNull())
    allocated = (allocations.groupBy(*ALLOCATION_KEYS)
                 .agg(F.sum(int_or_null(F.col("doses_allouees"))).alias("doses"))
                 .where(F.col("doses").isNotNull()))
    joined = booked.join(
        allocated,
        (booked["id_centre"] == allocated["id_centre"])
        & (booked["departement"] == allocated["code_departement"])
        & (booked["date_debut_semaine"] == allocated["date_debut_semaine"]))
    return joined.select(booked["id_centre"], "departement", booked["date_debut_semaine"],
                         "bookings", "doses")


def overbooked_centre_weeks(appointments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Centre-weeks whose bookings exceed the doses allocated to them."""
    return (booked_and_allocated(appointments, allocations)
            .where(F.col("bookings") > F.col("doses"))
            .withColumn("excess", F.col("bookings") - F.col("doses")))


def doses_vs_bookings_by_department_month(appointments: DataFrame,
                                          allocations: DataFrame) -> DataFrame:
    """Monthly bookings beside allocated doses and planned appointments per department."""
    booked = (distinct_bookings(appointments, "departement", "date_debut_semaine", "nb")
              .where(F.col("departement").isNotNull()
                     & F.col("date_debut_semaine").isNotNull())
              .groupBy("departement", month_label(F.col("date_debut_semaine")).alias("month"))
              .agg(F.sum("nb").alias("bookings")))
    allocated = (allocations
                 .where(F.col("code_departement").isNotNull()
                        & F.col("date_debut_semaine").isNotNull())
                 .groupBy(F.col("code_departement").alias("departement"),
                          month_label(F.col("date_debut_semaine")).alias("month"))
                 .agg(F.sum(int_or_null(F.col("doses_allouees"))).alias("doses"),
                      F.sum(int_or_null(F.col("rdv_pris"))).alias("planned")))
    return (booked.join(allocated, ["departement", "month"], "full")
            .select("departement", "month", "bookings", "doses", "planned"))


def centre_utilisation_by_month(appointments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Bookings as a share of allocated doses per centre and month.

    Bookings (each id once) and readable allocated doses (every allocation
    row) are each summed per (id_centre, month) before a full outer join on
    the exact centre text; utilisation = bookings / doses, NULL when doses
    is missing or not positive. Rows with a NULL centre or date are left out.
    """
    booked = (distinct_bookings(appointments, "id_centre", "date_debut_semaine", "nb")
              .where(F.col("id_centre").isNotNull() & F.col("date_debut_semaine").isNotNull())
              .groupBy("id_centre", month_label(F.col("date_debut_semaine")).alias("month"))
              .agg(F.sum("nb").alias("bookings")))
    allocated = (allocations
                 .where(F.col("id_centre").isNotNull() & F.col("date_debut_semaine").isNotNull())
                 .groupBy("id_centre", month_label(F.col("date_debut_semaine")).alias("month"))
                 .agg(F.sum(int_or_null(F.col("doses_allouees"))).alias("doses")))
    return (booked.join(allocated, ["id_centre", "month"], "full")
            .select("id_centre", "month", "bookings", "doses",
                    ratio(F.col("bookings"), F.col("doses")).alias("utilisation")))


def run_centre_utilisation_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centre_utilisation_by_month(read_table(spark, tables_dir, "appointments"),
                                       read_table(spark, tables_dir, "allocations"))


def run_conflicting_allocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_allocations(read_table(spark, tables_dir, "allocations"))


def run_fill_rate_by_region_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_rate_by_region_week(read_table(spark, tables_dir, "allocations"))


def run_allocations_without_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations_without_bookings(read_table(spark, tables_dir, "allocations"),
                                        read_table(spark, tables_dir, "appointments"))


def run_overbooked_centre_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overbooked_centre_weeks(read_table(spark, tables_dir, "appointments"),
                                   read_table(spark, tables_dir, "allocations"))


def run_doses_vs_bookings_by_department_month(spark: SparkSession,
                                              tables_dir: str) -> DataFrame:
    return doses_vs_bookings_by_department_month(
        read_table(spark, tables_dir, "appointments"),
        read_table(spark, tables_dir, "allocations"))


# DuckDB statements of the same results, used by the tests.
_READ_INT = ("CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') "
             "THEN CAST(trim({c}) AS BIGINT) END")
_DOSES = _READ_INT.format(c="doses_allouees")
_PLANNED = _READ_INT.format(c="rdv_pris")

CONFLICTING_ALLOCATIONS_SQL = """
SELECT id_centre, date_debut_semaine, code_departement, count(*) AS rows,
       count(DISTINCT (doses_allouees, rdv_pris)) AS pairs
FROM allocations GROUP BY 1, 2, 3 HAVING count(DISTINCT (doses_allouees, rdv_pris)) > 1
"""

FILL_RATE_BY_REGION_WEEK_SQL = f"""
WITH r AS (
  SELECT code_region, date_debut_semaine, {_DOSES} AS d, {_PLANNED} AS p
  FROM allocations WHERE code_region IS NOT NULL AND date_debut_semaine IS NOT NULL)
SELECT code_region, date_debut_semaine, CAST(sum(d) AS BIGINT) AS doses,
       CAST(sum(p) AS BIGINT) AS planned,
       CASE WHEN sum(d) <> 0 THEN CAST(sum(p) AS DOUBLE) / sum(d) END AS fill_rate
FROM r WHERE d IS NOT NULL AND p IS NOT NULL GROUP BY 1, 2
"""

ALLOCATIONS_WITHOUT_BOOKINGS_SQL = f"""
SELECT date_debut_semaine, id_centre, code_departement, count(*) AS rows,
       CAST(sum({_DOSES}) AS BIGINT) AS doses
FROM allocations v
WHERE NOT EXISTS (
  SELECT 1 FROM appointments a
  WHERE a.date_debut_semaine = v.date_debut_semaine AND a.id_centre = v.id_centre
    AND a.departement = v.code_departement)
GROUP BY 1, 2, 3
"""

OVERBOOKED_CENTRE_WEEKS_SQL = f"""
WITH b AS (
  SELECT id_centre, departement, date_debut_semaine, sum(nb) AS bookings
  FROM (SELECT DISTINCT * FROM appointments) GROUP BY 1, 2, 3),
v AS (
  SELECT id_centre, code_departement, date_debut_semaine, sum({_DOSES}) AS doses
  FROM allocations GROUP BY 1, 2, 3)
SELECT b.id_centre, b.departement, b.date_debut_semaine, CAST(b.bookings AS BIGINT) AS bookings,
       CAST(v.doses AS BIGINT) AS doses, CAST(b.bookings - v.doses AS BIGINT) AS excess
FROM b JOIN v ON v.id_centre = b.id_centre AND v.code_departement = b.departement
  AND v.date_debut_semaine = b.date_debut_semaine
WHERE b.bookings > v.doses
"""

DOSES_VS_BOOKINGS_BY_DEPARTMENT_MONTH_SQL = f"""
WITH b AS (
  SELECT departement, strftime(date_debut_semaine, '%Y-%m') AS month, sum(nb) AS bookings
  FROM (SELECT DISTINCT * FROM appointments)
  WHERE departement IS NOT NULL AND date_debut_semaine IS NOT NULL GROUP BY 1, 2),
v AS (
  SELECT code_departement AS departement, strftime(date_debut_semaine, '%Y-%m') AS month,
         sum({_DOSES}) AS doses, sum({_PLANNED}) AS planned
  FROM allocations
  WHERE code_departement IS NOT NULL AND date_debut_semaine IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(b.departement, v.departement) AS departement, coalesce(b.month, v.month) AS month,
       CAST(b.bookings AS BIGINT) AS bookings, CAST(v.doses AS BIGINT) AS doses,
       CAST(v.planned AS BIGINT) AS planned
FROM b FULL JOIN v ON v.departement = b.departement AND v.month = b.month
"""

CENTRE_UTILISATION_BY_MONTH_SQL = f"""
WITH b AS (
  SELECT id_centre, strftime(date_debut_semaine, '%Y-%m') AS month, sum(nb) AS bookings
  FROM (SELECT DISTINCT * FROM appointments)
  WHERE id_centre IS NOT NULL AND date_debut_semaine IS NOT NULL GROUP BY 1, 2),
v AS (
  SELECT id_centre, strftime(date_debut_semaine, '%Y-%m') AS month, sum({_DOSES}) AS doses
  FROM allocations
  WHERE id_centre IS NOT NULL AND date_debut_semaine IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(b.id_centre, v.id_centre) AS id_centre, coalesce(b.month, v.month) AS month,
       CAST(b.bookings AS BIGINT) AS bookings, CAST(v.doses AS BIGINT) AS doses,
       CASE WHEN v.doses > 0 THEN CAST(b.bookings AS DOUBLE) / v.doses END AS utilisation
FROM b FULL JOIN v ON v.id_centre = b.id_centre AND v.month = b.month
"""
