"""Exporting tables as CSV and reading them back with their declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.functions import utc_text
from dosemart.plans.feeds import failed_files
from dosemart.schemas import CENTRES_TABLE_SCHEMA
from dosemart.session import fresh_work_dir, stored
from dosemart.sinks import read_csv, write_csv
from dosemart.sources.records import parsed_feed_files
from dosemart.sources.tables import read_table


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV under ``path`` and read it back with its own schema.

    Quotes are added only where needed and doubled inside; line breaks in
    text are read back with the multi-line reader; decimals keep their
    scale and timestamps their microseconds.
    """
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def _csv_line(fields: Column) -> Column:
    """One CSV record: quotes only around commas, quotes and line breaks; NULL is empty."""
    quoted = lambda v: F.when(v.rlike(r'[,"\r\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.array_join(F.transform(fields, lambda v: F.coalesce(quoted(v), v, F.lit(""))), ",")


def publish_transformed_csv(feed_files: DataFrame, out_dir: str) -> DataFrame:
    """A clean CSV of its own for every landed file, and its records as
    ``file_id, record_no, record``, the header being record 0.

    The columns are the row number ``id``, the file's own columns and the run time,
    ``execution_date``, which takes the place of a column of that name. Each CSV is the only
    file in ``out_dir/csv/file_id=<id>``. The table ``out_dir/failures`` names the files that
    give none: they cannot be decoded, have no data row, or have a column ``id`` of their own.
    A landed file is one row, so its CSV is written by one task, from start to end.
    """
    parsed = parsed_feed_files(feed_files)
    own_id = F.array_contains("header", "id")
    failed_files(feed_files, parsed).union(
        parsed.where((F.size("kept") > 0) & own_id).select("file_id", "feed", "path", F.lit("own_id_column"))
    ).write.parquet(f"{out_dir}/failures")
    stamp, run_time = F.lit("execution_date"), utc_text(F.col("landed_at"))
    last = lambda value: F.when(F.array_contains("header", stamp), F.array().cast("array<string>")).otherwise(F.array(value))
    in_place = lambda fields: F.transform(
        fields, lambda v, i: F.when(F.get("header", i) == stamp, run_time).otherwise(v))
    line = lambda r, i: _csv_line(F.concat(F.array((i + 1).cast("string")), in_place(r["fields"]), last(run_time)))
    head = _csv_line(F.concat(F.array(F.lit("id")), F.col("header"), last(stamp)))
    published = stored(parsed.where((F.size("kept") > 0) & ~own_id).select(
        "file_id", F.concat(F.array(head), F.transform("kept", line)).alias("records")), "csv-records")
    (published.select("file_id", F.array_join("records", "\n")).write.partitionBy("file_id").text(f"{out_dir}/csv"))
    return (published.select("file_id", F.posexplode("records").alias("record_no", "record"))
            .withColumn("record_no", F.col("record_no").cast("long")))


def run_publish_transformed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_transformed_csv(read_table(spark, tables_dir, "feed_files"), fresh_work_dir(spark, "published"))


def run_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    centres = read_table(spark, tables_dir, "centres")
    return csv_round_trip(centres.select(*CENTRES_TABLE_SCHEMA.fieldNames()),
                          fresh_work_dir(spark, "centres-csv"))


# DuckDB statement of the same result (the table itself), used by the tests.
CSV_ROUND_TRIP_SQL = "SELECT * FROM centres"
