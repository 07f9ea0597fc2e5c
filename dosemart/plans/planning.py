"""Planning ahead: what allocated vials can serve, how many bookings to expect,
and which centres can hand doses to others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosemart.functions import int_or_null
from dosemart.operators import distinct_bookings
from dosemart.plans.allocations import booked_and_allocated
from dosemart.plans.calendar import CALENDAR_END, CALENDAR_START
from dosemart.sources.tables import read_table

#: Weeks whose mean is the forecast for the next one.
FORECAST_WEEKS = 4


def bookings_vs_vial_capacity(appointments: DataFrame, allocations: DataFrame,
                              allocation_vaccines: DataFrame, vaccines: DataFrame) -> DataFrame:
    """Weekly bookings per centre beside the doses that its allocated vials hold.

    Vials are turned into doses by the vaccine of their allocation. ``unknown_rows``
    counts allocations whose vials or vaccine cannot be read; they add no capacity.
    """
    keys = [F.trim("id_centre").alias("id_centre"), F.col("date_debut_semaine")]
    in_week = F.col("id_centre").isNotNull() & F.col("date_debut_semaine").isNotNull()
    booked = (distinct_bookings(appointments, "id_centre", "date_debut_semaine", "nb")
              .where(in_week).groupBy(*keys).agg(F.sum("nb").alias("bookings")))
    vaccine_of = (allocation_vaccines.groupBy(F.col("allocation_id").alias("id"))
                  .agg(F.max("type_de_vaccin").alias("type_de_vaccin")))
    per_vial = (vaccines.groupBy("type_de_vaccin")
                .agg(F.max_by("doses_par_ucd", F.struct("id")).alias("per_vial")))
    doses = int_or_null(F.col("nombre_ucd")) * F.col("per_vial")
    held = (allocations.where(in_week).select("id", "id_centre", "date_debut_semaine", "nombre_ucd")
            .join(vaccine_of, "id", "left").join(per_vial, "type_de_vaccin", "left")
            .groupBy(*keys)
            .agg(F.sum(doses).alias("capacity"), F.count_if(doses.isNull()).alias("unknown_rows")))
    return (booked.join(held, ["id_centre", "date_debut_semaine"], "full")
            .select("id_centre", "date_debut_semaine", "bookings", "capacity", "unknown_rows",
                    (F.col("capacity") - F.col("bookings")).alias("free_doses")))


def forecast_bookings_by_department(appointments: DataFrame, first_week: str | None = "2022-01-03",
                                    last_week: str | None = "2022-12-26") -> DataFrame:
    """Each department's bookings per week (Mondays from ``first_week`` to ``last_week``)
    beside their forecast, the mean of the FORECAST_WEEKS weeks before. Weeks without
    bookings count as 0.

    In place of None comes the first or last week that has bookings within the
    calendar, so a mistyped year adds no centuries of empty weeks."""
    monday = F.weekday("date_debut_semaine") == 0
    booked = (distinct_bookings(appointments, "departement", "date_debut_semaine", "nb")
              .where(F.col("departement").isNotNull() & monday)
              .groupBy("departement", F.col("date_debut_semaine").alias("week"))
              .agg(F.sum("nb").alias("nb")))
    if first_week is None or last_week is None:
        known = F.col("date_debut_semaine").between(*(F.lit(day).cast("date") for day in (CALENDAR_START, CALENDAR_END)))
        found = (appointments.where(F.col("departement").isNotNull() & monday & known)
                 .agg(F.min("date_debut_semaine"), F.max("date_debut_semaine")).first())
        # Without any week in the calendar there is nothing to forecast: the range is empty.
        first_week, last_week = first_week or found[0] or CALENDAR_END, last_week or found[1] or CALENDAR_START
    first, last = (F.lit(day).cast("date") for day in (first_week, last_week))
    begin = F.date_sub(first, 7 * FORECAST_WEEKS)
    weeks = F.sequence(begin, F.greatest(begin, last), F.expr("INTERVAL 7 DAYS"))
    grid = booked.select("departement").distinct().select("departement", F.explode(weeks).alias("week"))
    earlier = Window.partitionBy("departement").orderBy("week").rowsBetween(-FORECAST_WEEKS, -1)
    return (grid.join(booked, ["departement", "week"], "left")
            .select("departement", "week", F.coalesce("nb", F.lit(0)).cast("bigint").alias("bookings"))
            .withColumn("forecast", F.avg("bookings").over(earlier))
            .where(F.col("week").between(first, last)))


def plan_dose_transfers(appointments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Which centres hand spare doses to overbooked ones of their department and week.

    Givers and takers queue by how much they can give or need, largest first. The two
    queues are laid side by side, dose by dose: wherever the next giver or taker begins,
    a new transfer does. Windows run over one row per centre of a department-week.
    """
    week = ["date_debut_semaine", "departement"]
    balance = F.col("doses") - F.col("bookings")
    centres = (booked_and_allocated(appointments, allocations).where(balance != 0)
               .select(*week, "id_centre", (balance > 0).alias("gives"), F.abs(balance).alias("size")))
    queue = Window.partitionBy(*week, "gives").orderBy(F.desc("size"), "id_centre")
    queued = centres.withColumn("end", F.sum("size").over(queue))
    giver, taker = (lambda c: F.when(F.col("gives"), F.col(c))), (lambda c: F.when(~F.col("gives"), F.col(c)))
    begins = (queued.groupBy(*week, (F.col("end") - F.col("size")).alias("start"))
              .agg(F.max(giver("id_centre")).alias("giver"), F.max(taker("id_centre")).alias("taker"),
                   F.max(giver("end")).alias("spare"), F.max(taker("end")).alias("missing")))
    line = Window.partitionBy(*week).orderBy("start")
    whole = Window.partitionBy(*week)
    moved = F.least(F.max("spare").over(whole), F.max("missing").over(whole))
    stop = F.least(F.lead("start").over(line), moved)
    one_sided = F.max("spare").over(whole).isNull() | F.max("missing").over(whole).isNull()
    return (begins.select(*week, F.last("giver", ignorenulls=True).over(line).alias("from_centre"),
                          F.last("taker", ignorenulls=True).over(line).alias("to_centre"),
                          F.when(~one_sided, stop - F.col("start")).alias("doses"))
            .where(F.col("doses") > 0))


def run_bookings_vs_vial_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bookings_vs_vial_capacity(*(read_table(spark, tables_dir, name) for name in (
        "appointments", "allocations", "allocation_vaccines", "vaccines")))


def run_forecast_bookings_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_bookings_by_department(read_table(spark, tables_dir, "appointments"))


def run_plan_dose_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_dose_transfers(read_table(spark, tables_dir, "appointments"),
                               read_table(spark, tables_dir, "allocations"))


# DuckDB statements of the same results, used by the tests.
_READ_INT = ("CASE WHEN regexp_matches({c}, '^\\s*[+-]?[0-9]+\\s*$') "
             "THEN CAST(trim({c}) AS BIGINT) END")

BOOKINGS_VS_VIAL_CAPACITY_SQL = f"""
WITH booked AS (
  SELECT trim(id_centre) AS c, date_debut_semaine AS d, sum(nb) AS bookings
  FROM (SELECT DISTINCT id, id_centre, date_debut_semaine, nb FROM appointments)
  WHERE id_centre IS NOT NULL AND date_debut_semaine IS NOT NULL GROUP BY ALL),
rows AS (
  SELECT trim(a.id_centre) AS c, a.date_debut_semaine AS d,
         {_READ_INT.format(c="a.nombre_ucd")} * (
           SELECT arg_max(v.doses_par_ucd, v.id) FROM vaccines v
           WHERE v.type_de_vaccin = m.type_de_vaccin) AS doses
  FROM allocations a
  LEFT JOIN (SELECT DISTINCT * FROM allocation_vaccines) m ON m.allocation_id = a.id
  WHERE a.id_centre IS NOT NULL AND a.date_debut_semaine IS NOT NULL),
held AS (
  SELECT c, d, sum(doses) AS capacity, count(*) - count(doses) AS unknown_rows
  FROM rows GROUP BY ALL)
SELECT c AS id_centre, d AS date_debut_semaine, CAST(bookings AS BIGINT) AS bookings,
       CAST(capacity AS BIGINT) AS capacity, unknown_rows,
       CAST(capacity - bookings AS BIGINT) AS free_doses
FROM booked FULL JOIN held USING (c, d)
"""

PLAN_DOSE_TRANSFERS_SQL = f"""
WITH booked AS (
  SELECT id_centre, departement, date_debut_semaine, sum(nb) AS bookings
  FROM (SELECT DISTINCT id, id_centre, departement, date_debut_semaine, nb FROM appointments)
  GROUP BY ALL),
allocated AS (
  SELECT id_centre, code_departement AS departement, date_debut_semaine,
         sum({_READ_INT.format(c="doses_allouees")}) AS doses
  FROM allocations GROUP BY ALL),
balances AS (
  SELECT *, doses - bookings AS balance
  FROM booked JOIN allocated USING (id_centre, departement, date_debut_semaine)),
queues AS (
  SELECT *, sum(abs(balance)) OVER (
    PARTITION BY date_debut_semaine, departement, balance > 0
    ORDER BY abs(balance) DESC, id_centre ROWS UNBOUNDED PRECEDING) AS stop
  FROM balances WHERE balance <> 0)
SELECT g.date_debut_semaine, g.departement, g.id_centre AS from_centre, t.id_centre AS to_centre,
       CAST(least(g.stop, t.stop) - greatest(g.stop - g.balance, t.stop + t.balance) AS BIGINT) AS doses
FROM queues g JOIN queues t
  ON g.date_debut_semaine = t.date_debut_semaine AND g.departement = t.departement
WHERE g.balance > 0 AND t.balance < 0
  AND least(g.stop, t.stop) > greatest(g.stop - g.balance, t.stop + t.balance)
"""
