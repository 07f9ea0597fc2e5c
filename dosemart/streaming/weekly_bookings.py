"""Weekly booking totals kept current as booking loads arrive.

Booking loads land as Parquet files, in any order, and a load may arrive twice.
Copies of a row share its id and its load date, so each micro-batch looks for the
ids it brings only among earlier rows of the months of load dates it touches. What is new is
kept, and its totals per week are stored for the batch; the current totals are the
sum over batches. Nothing is dropped for being late. A batch that is handled again
after a stop replaces its own rows and totals, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosemart.schemas import APPOINTMENTS
from dosemart.session import fresh_work_dir
from dosemart.sinks.tables import read_or_empty

_ROWS = (T.StructType().add("id", "long").add("date_debut_semaine", "date").add("nb", "integer")
         .add("execution_date", "date").add("batch_id", "long").add("load_month", "date"))
_TOTALS = (T.StructType().add("date_debut_semaine", "date").add("bookings", "long")
           .add("rows", "long").add("batch_id", "long"))


class WeeklyTotals:
    """The per-batch handler and its two tables under ``work_dir``."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.rows_dir, self.totals_dir = f"{work_dir}/rows", f"{work_dir}/totals"

    def _write(self, df: DataFrame, path: str, *partitions: str) -> None:
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "date_debut_semaine", "nb", "execution_date").distinct()
        rows = rows.withColumn("load_month", F.trunc("execution_date", "month"))
        # One short row for each month of load dates: only its folders are read.
        months = F.broadcast(rows.select(F.col("load_month").alias("touched")).distinct())
        earlier = (read_or_empty(self.spark, self.rows_dir, _ROWS)
                   .filter(F.col("batch_id") != batch_id)
                   .join(months, F.col("load_month").eqNullSafe(F.col("touched")), "left_semi"))
        new = rows.join(earlier.select("id"), "id", "left_anti").withColumn("batch_id", F.lit(batch_id))
        # Gathered by month before they are written: a file or a few for each, however many load dates.
        self._write(new.hint("rebalance", "load_month"), self.rows_dir, "batch_id", "load_month")
        kept = read_or_empty(self.spark, self.rows_dir, _ROWS).filter(F.col("batch_id") == batch_id)
        self._write(kept.groupBy("batch_id", "date_debut_semaine")
                    .agg(F.sum("nb").alias("bookings"), F.count(F.lit(1)).alias("rows")),
                    self.totals_dir, "batch_id")

    def totals(self) -> DataFrame:
        """Per week: bookings (sum of nb) and distinct rows."""
        return (read_or_empty(self.spark, self.totals_dir, _TOTALS).groupBy("date_debut_semaine")
                .agg(F.sum("bookings").alias("bookings"), F.sum("rows").alias("rows")))


def run_weekly_totals(spark: SparkSession, source: str, work_dir: str,
                      files_per_batch: int = 16) -> DataFrame:
    """Process every booking load under ``source`` (a Parquet file, or a folder of
    them) and return the current totals. Rerunning with the same ``work_dir``
    resumes from its checkpoint and only reads loads that arrived since."""
    loads = (spark.readStream.schema(APPOINTMENTS.load_schema())
             .option("pathGlobFilter", "*.parquet")
             .option("recursiveFileLookup", True)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    handler = WeeklyTotals(spark, work_dir)
    query = (loads.writeStream
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(handler.handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return handler.totals()


def run_streaming_weekly_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored appointments table through the weekly totals."""
    return run_weekly_totals(spark, f"{tables_dir.rstrip('/')}/appointments.parquet",
                             fresh_work_dir(spark, "weekly-bookings"))


# DuckDB statement of the same result, used by the tests.
STREAMING_WEEKLY_BOOKINGS_SQL = """
SELECT date_debut_semaine, CAST(sum(nb) AS BIGINT) AS bookings, count(*) AS rows
FROM (SELECT DISTINCT * FROM appointments) GROUP BY 1
"""
