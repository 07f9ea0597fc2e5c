"""Booking analyses over the appointments table.

Most of them count a batch loaded twice once: copies share their ``id`` and
are removed by :func:`dosemart.operators.distinct_bookings` (one exchange
hashed on ``id``), after which every grouping is a partial plus final hash
aggregate whose exchange only carries per-partition partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosemart.functions import month_label, ratio
from dosemart.operators import distinct_bookings, hashed_on_id, mark_unique_ids
from dosemart.session import fresh_work_dir
from dosemart.sources.tables import read_table

# Rows loaded more than this many days after their week count as late.
LATE_AFTER_DAYS = 28


def _centre_key():
    return F.trim(F.col("id_centre"))


def unique_bookings(appointments: DataFrame) -> DataFrame:
    """Every booking once: copies left by a batch loaded twice removed."""
    others = [c for c in appointments.columns if c != "id"]
    return mark_unique_ids(distinct_bookings(appointments, *others))


def write_unique_bookings(appointments: DataFrame, path: str) -> None:
    """Write the bookings once each, partitioned by load date.

    Copies of a load share its load date, so each date is deduplicated on
    its own: a daily run passes only the new load dates, and rewriting a
    date replaces just that partition (dynamic overwrite). Before writing,
    rows are rebalanced on the load date: adaptive execution packs small
    dates into one file and splits a large date into advisory-sized pieces,
    so no date lands whole in one task and no task writes a file per date.
    Analyses that read the result skip their own deduplication exchange.
    """
    (unique_bookings(appointments)
     .hint("rebalance", "execution_date")
     .sortWithinPartitions("execution_date", "id_centre")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("execution_date").parquet(path))


def bookings_by_department_week(appointments: DataFrame) -> DataFrame:
    """Bookings, booster bookings, rows and distinct centres per department and week."""
    return (distinct_bookings(appointments, "departement", "date_debut_semaine", "nb",
                              "nb_rdv_rappel", "id_centre")
            .groupBy("departement", "date_debut_semaine")
            .agg(F.sum("nb").alias("bookings"),
                 F.sum("nb_rdv_rappel").alias("booster"),
                 F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("id_centre").alias("centres")))


def bookings_by_region_month(appointments: DataFrame) -> DataFrame:
    """Bookings and rows per region and month of the week start."""
    return (distinct_bookings(appointments, "code_region", "date_debut_semaine", "nb")
            .groupBy("code_region", month_label(F.col("date_debut_semaine")).alias("month"))
            .agg(F.sum("nb").alias("bookings"), F.count(F.lit(1)).alias("rows")))


def bookings_by_dose_rank_week(appointments: DataFrame) -> DataFrame:
    """Bookings, health-insurance and booster bookings per dose rank and week."""
    return (distinct_bookings(appointments, "rang_vaccinal", "date_debut_semaine", "nb",
                              "nb_rdv_cnam", "nb_rdv_rappel")
            .groupBy("rang_vaccinal", "date_debut_semaine")
            .agg(F.sum("nb").alias("bookings"), F.sum("nb_rdv_cnam").alias("cnam"),
                 F.sum("nb_rdv_rappel").alias("booster")))


def top_centres_by_bookings(appointments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` centres with the most bookings, ranked from 1.

    Centre ids are compared without surrounding spaces; ties go to the
    smaller id. The top-k is taken per partition and merged, so only ``k``
    rows per partition ever meet in one task.
    """
    totals = (distinct_bookings(appointments, "id_centre", "nb")
              .where(F.col("id_centre").isNotNull())
              .groupBy(_centre_key().alias("id_centre"))
              .agg(F.sum("nb").alias("bookings"))
              .where(F.col("bookings").isNotNull()))
    top = totals.orderBy(F.desc("bookings"), F.asc("id_centre")).limit(k)
    order = Window.orderBy(F.desc("bookings"), F.asc("id_centre"))
    return top.select(F.row_number().over(order).alias("rank"), "id_centre", "bookings")


def centre_booking_span(appointments: DataFrame) -> DataFrame:
    """First and last booked week, number of weeks and bookings per centre."""
    return (distinct_bookings(appointments, "id_centre", "date_debut_semaine", "nb")
            .where(F.col("id_centre").isNotNull())
            .groupBy(_centre_key().alias("id_centre"))
            .agg(F.min("date_debut_semaine").alias("first_week"),
                 F.max("date_debut_semaine").alias("last_week"),
                 F.countDistinct("date_debut_semaine").alias("weeks"),
                 F.sum("nb").alias("bookings")))


def cumulative_bookings_by_centre(appointments: DataFrame) -> DataFrame:
    """Weekly bookings per centre and the running total up to each week.

    The window runs over the weekly totals (one row per centre-week), not
    over booking rows, so even the mass centre's partition stays small.
    """
    weekly = (distinct_bookings(appointments, "id_centre", "date_debut_semaine", "nb")
              .where(F.col("id_centre").isNotNull() & F.col("date_debut_semaine").isNotNull())
              .groupBy(_centre_key().alias("id_centre"), "date_debut_semaine")
              .agg(F.sum(F.coalesce(F.col("nb"), F.lit(0))).alias("weekly")))
    running = (Window.partitionBy("id_centre").orderBy("date_debut_semaine")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return weekly.select("id_centre", "date_debut_semaine", "weekly",
                         F.sum("weekly").over(running).alias("cumulative"))


def booking_week_over_week_change(appointments: DataFrame) -> DataFrame:
    """Bookings per department and week beside those exactly seven days earlier."""
    weekly = (distinct_bookings(appointments, "departement", "date_debut_semaine", "nb")
              .where(F.col("date_debut_semaine").isNotNull())
              .groupBy("departement", "date_debut_semaine")
              .agg(F.sum(F.coalesce(F.col("nb"), F.lit(0))).alias("bookings")))
    day = F.unix_date(F.col("date_debut_semaine"))
    week_before = Window.partitionBy("departement").orderBy(day).rangeBetween(-7, -7)
    previous = F.max("bookings").over(week_before)
    return (weekly.select("departement", "date_debut_semaine", "bookings",
                          previous.alias("previous"))
            .withColumn("change", F.col("bookings") - F.col("previous")))


def booster_share_by_region_month(appointments: DataFrame) -> DataFrame:
    """Booster bookings as a share of bookings per region and month."""
    counted = (distinct_bookings(appointments, "code_region", "date_debut_semaine", "nb",
                                 "nb_rdv_rappel")
               .where(F.col("nb").isNotNull() & F.col("nb_rdv_rappel").isNotNull()))
    return (counted
            .groupBy("code_region", month_label(F.col("date_debut_semaine")).alias("month"))
            .agg(F.sum("nb_rdv_rappel").alias("booster"), F.sum("nb").alias("bookings"))
            .withColumn("share", ratio(F.col("booster"), F.col("bookings"))))


def approx_distinct_centres_per_week(appointments: DataFrame,
                                     relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct centres per week (HyperLogLog++, mergeable sketches).

    Each task keeps one fixed-size sketch per week and only sketches are
    shuffled, so memory does not grow with the number of centres.
    """
    return (appointments.groupBy("date_debut_semaine")
            .agg(F.approx_count_distinct("id_centre", rsd=relative_error)
                 .cast("double").alias("centres")))


def approx_booking_quantiles_by_department(appointments: DataFrame,
                                           accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row bookings.

    Greenwald-Khanna summaries per department are merged across tasks; the
    rank error is at most 1/accuracy, and the returned values are actual
    booking counts.
    """
    q = F.percentile_approx(F.col("nb"), [0.5, 0.9, 0.99], accuracy)
    return (distinct_bookings(appointments, "departement", "nb")
            .where(F.col("nb").isNotNull())
            .groupBy("departement")
            .agg(q.alias("q"))
            .select("departement",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def load_volume_by_run_date(appointments: DataFrame) -> DataFrame:
    """Per load date: rows, late rows, distinct weeks touched and the oldest."""
    lag = F.datediff(F.col("execution_date"), F.col("date_debut_semaine"))
    return (distinct_bookings(appointments, "execution_date", "date_debut_semaine")
            .groupBy("execution_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(lag > LATE_AFTER_DAYS, F.lit(1))).alias("late_rows"),
                 F.countDistinct("date_debut_semaine").alias("weeks"),
                 F.min("date_debut_semaine").alias("oldest_week")))


def late_appointment_rows(appointments: DataFrame) -> DataFrame:
    """Booking rows loaded more than four weeks after their week."""
    lag = F.datediff(F.col("execution_date"), F.col("date_debut_semaine"))
    late = appointments.where(lag > LATE_AFTER_DAYS)
    return distinct_bookings(late, "id_centre", "date_debut_semaine", "execution_date") \
        .select("id", "id_centre", "date_debut_semaine", "execution_date",
                lag.alias("lag_days"))


def duplicate_appointment_rows(appointments: DataFrame) -> DataFrame:
    """Booking ids stored more than once, with their number of copies.

    Ids are nearly unique, so a map-side partial count would only build a
    table of every id; the ids are hashed first and counted once after the
    exchange.
    """
    return (hashed_on_id(appointments.select("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def booking_revisions(appointments: DataFrame) -> DataFrame:
    """Centre, week and dose-rank keys reported by several distinct rows."""
    return (appointments.groupBy("id_centre", "date_debut_semaine", "rang_vaccinal")
            .agg(F.countDistinct("id").alias("versions"),
                 F.min("nb").alias("min_nb"), F.max("nb").alias("max_nb"))
            .where(F.col("versions") > 1))


def run_unique_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    appointments = read_table(spark, tables_dir, "appointments")
    path = fresh_work_dir(spark, "unique-bookings")
    write_unique_bookings(appointments, path)
    return spark.read.parquet(path).select(*appointments.columns)


def run_bookings_by_department_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_by_department_week(read_table(spark, tables_dir, "appointments"))


def run_bookings_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_by_region_month(read_table(spark, tables_dir, "appointments"))


def run_bookings_by_dose_rank_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_by_dose_rank_week(read_table(spark, tables_dir, "appointments"))


def run_top_centres_by_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_centres_by_bookings(read_table(spark, tables_dir, "appointments"))


def run_centre_booking_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return centre_booking_span(read_table(spark, tables_dir, "appointments"))


def run_cumulative_bookings_by_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cumulative_bookings_by_centre(read_table(spark, tables_dir, "appointments"))


def run_booking_week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_week_over_week_change(read_table(spark, tables_dir, "appointments"))


def run_booster_share_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booster_share_by_region_month(read_table(spark, tables_dir, "appointments"))


def run_approx_distinct_centres_per_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_centres_per_week(read_table(spark, tables_dir, "appointments"))


def run_approx_booking_quantiles_by_department(spark: SparkSession,
                                               tables_dir: str) -> DataFrame:
    return approx_booking_quantiles_by_department(
        read_table(spark, tables_dir, "appointments"))


def run_load_volume_by_run_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_volume_by_run_date(read_table(spark, tables_dir, "appointments"))


def run_late_appointment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_appointment_rows(read_table(spark, tables_dir, "appointments"))


def run_duplicate_appointment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_appointment_rows(read_table(spark, tables_dir, "appointments"))


def run_booking_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return booking_revisions(read_table(spark, tables_dir, "appointments"))


# DuckDB statements of the same results, used by the tests.
_DISTINCT = "(SELECT DISTINCT * FROM appointments)"

BOOKINGS_BY_DEPARTMENT_WEEK_SQL = f"""
SELECT departement, date_debut_semaine, CAST(sum(nb) AS BIGINT) AS bookings,
       CAST(sum(nb_rdv_rappel) AS BIGINT) AS booster, count(*) AS rows,
       count(DISTINCT id_centre) AS centres
FROM {_DISTINCT} GROUP BY ALL
"""

BOOKINGS_BY_REGION_MONTH_SQL = f"""
SELECT code_region, strftime(date_debut_semaine, '%Y-%m') AS month,
       CAST(sum(nb) AS BIGINT) AS bookings, count(*) AS rows
FROM {_DISTINCT} GROUP BY ALL
"""

BOOKINGS_BY_DOSE_RANK_WEEK_SQL = f"""
SELECT rang_vaccinal, date_debut_semaine, CAST(sum(nb) AS BIGINT) AS bookings,
       CAST(sum(nb_rdv_cnam) AS BIGINT) AS cnam, CAST(sum(nb_rdv_rappel) AS BIGINT) AS booster
FROM {_DISTINCT} GROUP BY ALL
"""

TOP_CENTRES_BY_BOOKINGS_SQL = f"""
WITH t AS (
  SELECT trim(id_centre, ' ') AS id_centre, CAST(sum(nb) AS BIGINT) AS bookings
  FROM {_DISTINCT} WHERE id_centre IS NOT NULL GROUP BY 1 HAVING sum(nb) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, id_centre) AS INTEGER) AS rank,
       id_centre, bookings
FROM t ORDER BY bookings DESC, id_centre LIMIT 10
"""

CENTRE_BOOKING_SPAN_SQL = f"""
SELECT trim(id_centre, ' ') AS id_centre, min(date_debut_semaine) AS first_week,
       max(date_debut_semaine) AS last_week, count(DISTINCT date_debut_semaine) AS weeks,
       CAST(sum(nb) AS BIGINT) AS bookings
FROM {_DISTINCT} WHERE id_centre IS NOT NULL GROUP BY 1
"""

CUMULATIVE_BOOKINGS_BY_CENTRE_SQL = f"""
WITH w AS (
  SELECT trim(id_centre, ' ') AS id_centre, date_debut_semaine,
         CAST(sum(coalesce(nb, 0)) AS BIGINT) AS weekly
  FROM {_DISTINCT}
  WHERE id_centre IS NOT NULL AND date_debut_semaine IS NOT NULL GROUP BY 1, 2)
SELECT id_centre, date_debut_semaine, weekly,
       CAST(sum(weekly) OVER (PARTITION BY id_centre ORDER BY date_debut_semaine) AS BIGINT)
         AS cumulative
FROM w
"""

BOOKING_WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH w AS (
  SELECT departement, date_debut_semaine, CAST(sum(coalesce(nb, 0)) AS BIGINT) AS bookings
  FROM {_DISTINCT} WHERE date_debut_semaine IS NOT NULL GROUP BY 1, 2)
SELECT w.departement, w.date_debut_semaine, w.bookings, p.bookings AS previous,
       w.bookings - p.bookings AS change
FROM w LEFT JOIN w p ON p.departement IS NOT DISTINCT FROM w.departement
  AND p.date_debut_semaine = w.date_debut_semaine - 7
"""

BOOSTER_SHARE_BY_REGION_MONTH_SQL = f"""
SELECT code_region, strftime(date_debut_semaine, '%Y-%m') AS month,
       CAST(sum(nb_rdv_rappel) AS BIGINT) AS booster, CAST(sum(nb) AS BIGINT) AS bookings,
       CASE WHEN sum(nb) > 0 THEN CAST(sum(nb_rdv_rappel) AS DOUBLE) / sum(nb) END AS share
FROM {_DISTINCT} WHERE nb IS NOT NULL AND nb_rdv_rappel IS NOT NULL GROUP BY 1, 2
"""

LOAD_VOLUME_BY_RUN_DATE_SQL = f"""
SELECT execution_date, count(*) AS rows,
       count(*) FILTER (WHERE execution_date - date_debut_semaine > 28) AS late_rows,
       count(DISTINCT date_debut_semaine) AS weeks, min(date_debut_semaine) AS oldest_week
FROM {_DISTINCT} GROUP BY 1
"""

LATE_APPOINTMENT_ROWS_SQL = """
SELECT DISTINCT id, id_centre, date_debut_semaine, execution_date,
       CAST(execution_date - date_debut_semaine AS INTEGER) AS lag_days
FROM appointments WHERE execution_date - date_debut_semaine > 28
"""

DUPLICATE_APPOINTMENT_ROWS_SQL = """
SELECT id, count(*) AS copies FROM appointments GROUP BY id HAVING count(*) > 1
"""

BOOKING_REVISIONS_SQL = """
SELECT id_centre, date_debut_semaine, rang_vaccinal, count(DISTINCT id) AS versions,
       min(nb) AS min_nb, max(nb) AS max_nb
FROM appointments GROUP BY 1, 2, 3 HAVING count(DISTINCT id) > 1
"""

UNIQUE_BOOKINGS_SQL = "SELECT DISTINCT * FROM appointments"
