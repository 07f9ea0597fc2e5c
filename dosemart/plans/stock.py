"""Pharmacy stock analyses.

A few pharmacies hold most stock rows, so every per-pharmacy result is an
aggregate with a map-side partial step (a hot pharmacy is reduced to one
row per task before the exchange) rather than a window over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosemart.functions import int_or_null, month_label, vaccine_key, week_start
from dosemart.sources.tables import read_table


def stock_by_department_vaccine_week(stock: DataFrame) -> DataFrame:
    """Weekly doses, vials and distinct pharmacies per department and vaccine."""
    return (stock.where(F.col("date").isNotNull())
            .groupBy("code_departement",
                     vaccine_key(F.col("type_de_vaccin")).alias("vaccine"),
                     week_start(F.col("date")).alias("week"))
            .agg(F.sum("nb_doses").alias("doses"), F.sum("nb_ucd").alias("vials"),
                 F.countDistinct("finess").alias("pharmacies")))


def latest_stock_per_pharmacy(stock: DataFrame) -> DataFrame:
    """Latest reported stock of each vaccine at each pharmacy (ties to the largest id)."""
    keyed = stock.select("finess", vaccine_key(F.col("type_de_vaccin")).alias("vaccine"),
                         "date", "id", "nb_ucd", "nb_doses")
    latest = F.max_by(F.struct("date", "nb_ucd", "nb_doses"), F.struct("date", "id"))
    return (keyed.where(F.col("finess").isNotNull() & F.col("vaccine").isNotNull()
                        & F.col("date").isNotNull())
            .groupBy("finess", "vaccine").agg(latest.alias("s"))
            .select("finess", "vaccine", "s.date", "s.nb_ucd", "s.nb_doses"))


def stock_vs_allocations_by_department_week(stock: DataFrame,
                                            allocations: DataFrame) -> DataFrame:
    """Weekly pharmacy stock doses beside doses allocated to centres, per department."""
    held = (stock.where(F.col("code_departement").isNotNull() & F.col("date").isNotNull())
            .groupBy("code_departement", week_start(F.col("date")).alias("week"))
            .agg(F.sum("nb_doses").alias("stock_doses")))
    allocated = (allocations
                 .where(F.col("code_departement").isNotNull()
                        & F.col("date_debut_semaine").isNotNull())
                 .groupBy("code_departement", F.col("date_debut_semaine").alias("week"))
                 .agg(F.sum(int_or_null(F.col("doses_allouees"))).alias("allocated")))
    return (held.join(allocated, ["code_departement", "week"], "full")
            .select("code_departement", "week", "stock_doses", "allocated"))


def _reports(stock: DataFrame, *values: str) -> DataFrame:
    """``finess, vaccine, date, r``: the last report, by id, of a pharmacy's stock of a vaccine on a day."""
    return (stock.withColumn("vaccine", vaccine_key(F.col("type_de_vaccin")))
            .dropna(subset=["finess", "vaccine", "date", "nb_doses"])
            .groupBy("finess", "vaccine", "date")
            .agg(F.max_by(F.struct(*values), F.struct("id")).alias("r")))


def vaccine_use_by_department_month(stock: DataFrame) -> DataFrame:
    """Doses used and received per department, vaccine and month.

    Each report of a pharmacy's stock of a vaccine is compared with its previous one: a
    fall was used, a rise received. Of several reports for a day the one with the
    greatest id counts. The window runs over one row per pharmacy, vaccine and day.
    """
    reports = _reports(stock, "nb_doses", "code_departement")
    series = Window.partitionBy("finess", "vaccine").orderBy("date")
    change = F.col("r.nb_doses").cast("bigint") - F.lag("r.nb_doses").over(series)
    return (reports.select(F.col("r.code_departement").alias("code_departement"), "vaccine",
                           month_label(F.col("date")).alias("month"), change.alias("change"))
            .where(F.col("change").isNotNull())
            .groupBy("code_departement", "vaccine", "month")
            .agg(F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("used"),
                 F.sum(F.greatest(F.col("change"), F.lit(0))).alias("received")))


def doses_on_hand_by_department(stock: DataFrame) -> DataFrame:
    """``code_departement, vaccine, date, doses, pharmacies``: what a department's pharmacies hold on each
    day that one of them reports.

    A pharmacy holds what it last reported until it reports again. So each report changes its
    department's total by the difference from the one before, and the totals are running sums of these
    changes: no pharmacy has to be carried through the days between. A pharmacy belongs
    to the department of its newest row that names one, by id.
    """
    series = Window.partitionBy("finess", "vaccine").orderBy("date")
    before = F.lag("r.nb_doses").over(series)
    changes = _reports(stock, "nb_doses").select(
        "finess", "vaccine", "date", (F.col("r.nb_doses").cast("bigint") - F.coalesce(before, F.lit(0))).alias("change"),
        before.isNull().cast("bigint").alias("new"))
    home = (stock.where(F.col("code_departement").isNotNull()).groupBy("finess")
            .agg(F.max_by("code_departement", "id").alias("code_departement")))
    days = (changes.join(home, "finess", "left").groupBy("code_departement", "vaccine", "date")
            .agg(F.sum("change").alias("change"), F.sum("new").alias("new")))
    # One row for each day by now.
    so_far = Window.partitionBy("code_departement", "vaccine").orderBy("date")
    return days.select("code_departement", "vaccine", "date", F.sum("change").over(so_far).alias("doses"),
                       F.sum("new").over(so_far).alias("pharmacies"))


def run_doses_on_hand_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return doses_on_hand_by_department(read_table(spark, tables_dir, "stock"))


def run_vaccine_use_by_department_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccine_use_by_department_month(read_table(spark, tables_dir, "stock"))


def run_stock_by_department_vaccine_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_by_department_vaccine_week(read_table(spark, tables_dir, "stock"))


def run_latest_stock_per_pharmacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_stock_per_pharmacy(read_table(spark, tables_dir, "stock"))


def run_stock_vs_allocations_by_department_week(spark: SparkSession,
                                                tables_dir: str) -> DataFrame:
    return stock_vs_allocations_by_department_week(
        read_table(spark, tables_dir, "stock"),
        read_table(spark, tables_dir, "allocations"))


# DuckDB statements of the same results, used by the tests.
_VACCINE = "lower(regexp_replace(type_de_vaccin, '^\\s+|\\s+$', '', 'g'))"
_MONDAY = "CAST(date - (isodow(date) - 1) * INTERVAL 1 DAY AS DATE)"

VACCINE_USE_BY_DEPARTMENT_MONTH_SQL = f"""
WITH reports AS (
  SELECT *, {_VACCINE} AS vaccine FROM stock
  WHERE finess IS NOT NULL AND type_de_vaccin IS NOT NULL AND date IS NOT NULL
    AND nb_doses IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY finess, {_VACCINE}, date ORDER BY id DESC NULLS LAST) = 1),
changes AS (
  SELECT code_departement, vaccine, strftime(date, '%Y-%m') AS month,
         nb_doses - lag(nb_doses) OVER (PARTITION BY finess, vaccine ORDER BY date) AS change
  FROM reports)
SELECT code_departement, vaccine, month,
       CAST(coalesce(-sum(change) FILTER (change < 0), 0) AS BIGINT) AS used,
       CAST(coalesce(sum(change) FILTER (change > 0), 0) AS BIGINT) AS received
FROM changes WHERE change IS NOT NULL GROUP BY ALL
"""

DOSES_ON_HAND_BY_DEPARTMENT_SQL = f"""
WITH reports AS (
  SELECT finess, {_VACCINE} AS vaccine, date, nb_doses FROM stock
  WHERE finess IS NOT NULL AND type_de_vaccin IS NOT NULL AND date IS NOT NULL
    AND nb_doses IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY finess, {_VACCINE}, date ORDER BY id DESC) = 1),
home AS (
  SELECT finess, arg_max(code_departement, id) AS code_departement
  FROM stock WHERE code_departement IS NOT NULL GROUP BY finess),
held AS (
  SELECT r.*, h.code_departement,
         lead(date) OVER (PARTITION BY r.finess, vaccine ORDER BY date) AS until
  FROM reports r LEFT JOIN home h ON h.finess = r.finess),
days AS (SELECT DISTINCT code_departement, vaccine, date FROM held)
SELECT d.code_departement, d.vaccine, d.date, CAST(sum(h.nb_doses) AS BIGINT) AS doses,
       count(*) AS pharmacies
FROM days d JOIN held h ON h.code_departement IS NOT DISTINCT FROM d.code_departement
  AND h.vaccine = d.vaccine AND h.date <= d.date AND (h.until IS NULL OR h.until > d.date)
GROUP BY ALL
"""

STOCK_BY_DEPARTMENT_VACCINE_WEEK_SQL = f"""
SELECT code_departement, {_VACCINE} AS vaccine, {_MONDAY} AS week,
       CAST(sum(nb_doses) AS BIGINT) AS doses, CAST(sum(nb_ucd) AS BIGINT) AS vials,
       count(DISTINCT finess) AS pharmacies
FROM stock WHERE date IS NOT NULL GROUP BY 1, 2, 3
"""

LATEST_STOCK_PER_PHARMACY_SQL = f"""
SELECT finess, vaccine, date, nb_ucd, nb_doses FROM (
  SELECT finess, {_VACCINE} AS vaccine, date, nb_ucd, nb_doses,
         row_number() OVER (PARTITION BY finess, {_VACCINE} ORDER BY date DESC, id DESC) AS rn
  FROM stock
  WHERE finess IS NOT NULL AND type_de_vaccin IS NOT NULL AND date IS NOT NULL)
WHERE rn = 1
"""

STOCK_VS_ALLOCATIONS_BY_DEPARTMENT_WEEK_SQL = f"""
WITH s AS (
  SELECT code_departement, {_MONDAY} AS week, sum(nb_doses) AS stock_doses
  FROM stock WHERE code_departement IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
v AS (
  SELECT code_departement, date_debut_semaine AS week,
         sum(CASE WHEN regexp_matches(doses_allouees, '^\\s*[+-]?[0-9]+\\s*$')
                  THEN CAST(trim(doses_allouees) AS BIGINT) END) AS allocated
  FROM allocations
  WHERE code_departement IS NOT NULL AND date_debut_semaine IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.code_departement, v.code_departement) AS code_departement,
       coalesce(s.week, v.week) AS week, CAST(s.stock_doses AS BIGINT) AS stock_doses,
       CAST(v.allocated AS BIGINT) AS allocated
FROM s FULL JOIN v ON v.code_departement = s.code_departement AND v.week = s.week
"""
