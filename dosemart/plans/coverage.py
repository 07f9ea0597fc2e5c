"""Vaccination coverage analyses.

Counts and rates arrive as text, with either '.' or ',' as the decimal
mark; they are read with :mod:`dosemart.functions.numbers`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.functions import decimal_or_null, whole_or_null
from dosemart.operators import distinct_bookings
from dosemart.sources.tables import read_table

# The age band that holds the total over all bands.
ALL_AGES = "TOUT_AGE"

RATE_COLUMNS = ("taux_1_inj", "taux_termine", "taux_cumu_1_inj", "taux_cumu_termine",
                "taux_rappel", "taux_cumu_rappel", "taux_cumu_rappeleli")


def _age_bands(coverage: DataFrame) -> DataFrame:
    """Rows other than the all-ages total (a NULL band is kept)."""
    return coverage.where(F.col("classe_age").isNull() | (F.col("classe_age") != ALL_AGES))


def coverage_rates_typed(coverage: DataFrame) -> DataFrame:
    """Coverage with population as an integer and every rate as a double."""
    return coverage.select(
        "id", "semaine_injection", "departement_residence", "classe_age", "type_vaccin",
        whole_or_null(F.col("population_insee")).alias("population"),
        *[decimal_or_null(F.col(c)).alias(c) for c in RATE_COLUMNS])


def coverage_latest_by_department_age(coverage: DataFrame) -> DataFrame:
    """Latest cumulative first-dose and completed rates per department, band and vaccine."""
    latest = F.max_by(F.struct("semaine_injection", "taux_cumu_1_inj", "taux_cumu_termine"),
                      F.struct("semaine_injection", "id"))
    return (coverage.where(F.col("semaine_injection").isNotNull())
            .groupBy("departement_residence", "classe_age", "type_vaccin")
            .agg(latest.alias("s"))
            .select("departement_residence", "classe_age", "type_vaccin",
                    "s.semaine_injection",
                    decimal_or_null(F.col("s.taux_cumu_1_inj")).alias("taux_cumu_1_inj"),
                    decimal_or_null(F.col("s.taux_cumu_termine")).alias("taux_cumu_termine")))


def coverage_weekly_first_doses_by_region(coverage: DataFrame) -> DataFrame:
    """Weekly first injections and completed schedules per region of residence."""
    return (_age_bands(coverage)
            .groupBy("region_residence", "semaine_injection")
            .agg(F.sum(whole_or_null(F.col("effectif_1_inj"))).alias("first_doses"),
                 F.sum(whole_or_null(F.col("effectif_termine"))).alias("completed")))


def coverage_vs_bookings_by_department_week(coverage: DataFrame,
                                            appointments: DataFrame) -> DataFrame:
    """Weekly first injections beside first-dose bookings, per department.

    Coverage weeks are dated by their last day; six days earlier is the
    Monday the booking weeks use.
    """
    injected = (_age_bands(coverage)
                .select(F.col("departement_residence").alias("departement"),
                        F.date_sub(F.col("date"), 6).alias("week"),
                        whole_or_null(F.col("effectif_1_inj")).alias("n"))
                .where(F.col("departement").isNotNull() & F.col("week").isNotNull())
                .groupBy("departement", "week")
                .agg(F.sum("n").alias("first_injections")))
    booked = (distinct_bookings(appointments, "rang_vaccinal", "departement",
                                "date_debut_semaine", "nb")
              .where((F.col("rang_vaccinal") == 1) & F.col("departement").isNotNull()
                     & F.col("date_debut_semaine").isNotNull())
              .groupBy("departement", F.col("date_debut_semaine").alias("week"))
              .agg(F.sum("nb").alias("bookings")))
    return (injected.join(booked, ["departement", "week"], "full")
            .select("departement", "week", "first_injections", "bookings"))


def run_coverage_rates_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_rates_typed(read_table(spark, tables_dir, "coverage"))


def run_coverage_latest_by_department_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_latest_by_department_age(read_table(spark, tables_dir, "coverage"))


def run_coverage_weekly_first_doses_by_region(spark: SparkSession,
                                              tables_dir: str) -> DataFrame:
    return coverage_weekly_first_doses_by_region(read_table(spark, tables_dir, "coverage"))


def run_coverage_vs_bookings_by_department_week(spark: SparkSession,
                                                tables_dir: str) -> DataFrame:
    return coverage_vs_bookings_by_department_week(
        read_table(spark, tables_dir, "coverage"),
        read_table(spark, tables_dir, "appointments"))


# DuckDB statements of the same results, used by the tests.
_RATE = ("CASE WHEN regexp_matches(trim({c}), "
         "'^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$') "
         "THEN CAST(replace(trim({c}), ',', '.') AS DOUBLE) END")
_WHOLE = ("CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+$') "
          "THEN CAST(trim({c}) AS BIGINT) END")

COVERAGE_RATES_TYPED_SQL = (
    "SELECT id, semaine_injection, departement_residence, classe_age, type_vaccin, "
    + _WHOLE.format(c="population_insee") + " AS population, "
    + ", ".join(_RATE.format(c=c) + f" AS {c}" for c in RATE_COLUMNS)
    + " FROM coverage")

COVERAGE_LATEST_BY_DEPARTMENT_AGE_SQL = f"""
SELECT departement_residence, classe_age, type_vaccin, semaine_injection,
       {_RATE.format(c="taux_cumu_1_inj")} AS taux_cumu_1_inj,
       {_RATE.format(c="taux_cumu_termine")} AS taux_cumu_termine
FROM (SELECT *, row_number() OVER (
        PARTITION BY departement_residence, classe_age, type_vaccin
        ORDER BY semaine_injection DESC, id DESC) AS rn
      FROM coverage WHERE semaine_injection IS NOT NULL)
WHERE rn = 1
"""

COVERAGE_WEEKLY_FIRST_DOSES_BY_REGION_SQL = f"""
SELECT region_residence, semaine_injection,
       CAST(sum({_WHOLE.format(c="effectif_1_inj")}) AS BIGINT) AS first_doses,
       CAST(sum({_WHOLE.format(c="effectif_termine")}) AS BIGINT) AS completed
FROM coverage WHERE classe_age IS NULL OR classe_age <> 'TOUT_AGE' GROUP BY 1, 2
"""

COVERAGE_VS_BOOKINGS_BY_DEPARTMENT_WEEK_SQL = f"""
WITH c AS (
  SELECT departement_residence AS departement, CAST(date - INTERVAL 6 DAY AS DATE) AS week,
         sum({_WHOLE.format(c="effectif_1_inj")}) AS first_injections
  FROM coverage
  WHERE (classe_age IS NULL OR classe_age <> 'TOUT_AGE')
    AND departement_residence IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
b AS (
  SELECT departement, date_debut_semaine AS week, sum(nb) AS bookings
  FROM (SELECT DISTINCT * FROM appointments)
  WHERE rang_vaccinal = 1 AND departement IS NOT NULL AND date_debut_semaine IS NOT NULL
  GROUP BY 1, 2)
SELECT coalesce(c.departement, b.departement) AS departement, coalesce(c.week, b.week) AS week,
       CAST(c.first_injections AS BIGINT) AS first_injections,
       CAST(b.bookings AS BIGINT) AS bookings
FROM c FULL JOIN b ON b.departement = c.departement AND b.week = c.week
"""
