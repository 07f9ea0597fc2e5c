"""Reading the stored base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BASE_TABLES = ("appointments", "centres", "allocations", "communes", "stock",
               "coverage", "feed_files")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A base table stored as Parquet under ``tables_dir/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
