"""Do the facts say what was booked? Totals per centre, beside the bookings behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.operators import hashed_on_id
from dosemart.plans import datamart
from dosemart.sources.tables import read_table


def reconcile_facts_with_bookings(appointments: DataFrame, aggreg_count_vax: DataFrame,
                                  overload_appointment_monitoring: DataFrame) -> DataFrame:
    """``fact, id_centre, booked, repeated, joined, in_fact`` where a fact's total is not what was booked.

    booked counts every booking once; repeated is what batches loaded twice add to it. joined is what the
    fact's joins add, where a centre or an allocation matches several times, or lose, where
    none matches. Centres compare as exact text. The bookings are reduced to one
    row for each centre before they meet the facts.
    """
    # Copies share their id, which spreads them evenly over the tasks whatever their centre.
    once = (hashed_on_id(appointments.select("id", "id_centre", "nb"))
            .groupBy("id", "id_centre", "nb").agg(F.count("*").alias("copies")))
    booked = once.groupBy("id_centre").agg(F.sum("nb").alias("booked"), F.sum(F.col("nb") * F.col("copies")).alias("stored"))
    nothing = F.lit(0).cast("bigint")

    def total(fact: DataFrame, name: str, centre: str, bookings: str) -> DataFrame:
        return fact.select(F.lit(name).alias("fact"), F.col(centre).alias("id_centre"), nothing.alias("booked"),
                           nothing.alias("stored"), F.col(bookings).cast("bigint").alias("in_fact"))

    facts = {"aggreg_count_vax": (aggreg_count_vax, "gid", "nb_of_appointments"),
             "overload_appointment_monitoring": (overload_appointment_monitoring, "id_centre", "nb_rdv_pris")}
    names = F.explode(F.array(*map(F.lit, facts)))
    both = booked.select(names.alias("fact"), "id_centre", "booked", "stored", nothing.alias("in_fact"))
    for name, (fact, centre, bookings) in facts.items():
        both = both.union(total(fact, name, centre, bookings))
    sums = [F.coalesce(F.sum(c), nothing).alias(c) for c in ("booked", "stored", "in_fact")]
    return (both.groupBy("fact", "id_centre").agg(*sums)
            .select("fact", "id_centre", "booked", (F.col("stored") - F.col("booked")).alias("repeated"),
                    (F.col("in_fact") - F.col("stored")).alias("joined"), "in_fact")
            .where("repeated <> 0 or joined <> 0"))


def run_reconcile_facts_with_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both facts are built and stored first; if one fails, so does the check."""
    return reconcile_facts_with_bookings(read_table(spark, tables_dir, "appointments"),
                                         datamart.run_aggreg_count_vax(spark, tables_dir),
                                         datamart.run_overload_appointment_monitoring(spark, tables_dir))


# DuckDB statement of the same result, used by the tests.
RECONCILE_FACTS_WITH_BOOKINGS_SQL = f"""
WITH monitoring AS ({datamart.OVERLOAD_APPOINTMENT_MONITORING_SQL}),
facts AS (
  SELECT 'overload_appointment_monitoring' AS fact, id_centre, sum(nb_rdv_pris) AS in_fact
  FROM monitoring GROUP BY ALL
  UNION ALL
  SELECT 'aggreg_count_vax', CAST(c.gid AS VARCHAR), sum(a.nb)
  FROM centres c LEFT JOIN appointments a ON a.id_centre = CAST(c.gid AS VARCHAR) GROUP BY ALL),
once AS (SELECT id_centre, sum(nb) AS booked FROM (SELECT DISTINCT id, id_centre, nb FROM appointments) GROUP BY ALL),
stored AS (SELECT id_centre, sum(nb) AS stored FROM appointments GROUP BY ALL),
names AS (SELECT DISTINCT fact FROM facts),
sides AS (
  SELECT fact, id_centre, 0 AS booked, 0 AS stored, coalesce(in_fact, 0) AS in_fact FROM facts
  UNION ALL SELECT fact, id_centre, coalesce(booked, 0), 0, 0 FROM once, names
  UNION ALL SELECT fact, id_centre, 0, coalesce(stored, 0), 0 FROM stored, names),
totals AS (SELECT fact, id_centre, sum(booked) AS b, sum(stored) AS s, sum(in_fact) AS f FROM sides GROUP BY ALL)
SELECT fact, id_centre, CAST(b AS BIGINT) AS booked, CAST(s - b AS BIGINT) AS repeated,
       CAST(f - s AS BIGINT) AS joined, CAST(f AS BIGINT) AS in_fact
FROM totals WHERE s <> b OR f <> s
"""
