"""Column profiles: a quick look at tables before marts are built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosemart.sources.tables import read_table

BASE_TABLES = ("appointments", "centres", "allocations", "communes", "stock", "coverage")
#: Distinct values are estimated with 2^14 registers a column: an error of about 1 %.
SKETCH_BITS = 14


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: its rows, NULLs, distinct values (estimated)
    and the length of its longest text. All columns share one scan, and each task
    sends one row on."""
    profiles = []
    for position, field in enumerate(table.schema, start=1):
        value = F.col(f"`{field.name}`")
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        is_text = isinstance(field.dataType, T.StringType)
        profiles.append(F.struct(
            F.lit(position).alias("position"), F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, F.lit(SKETCH_BITS)))
            .cast("double").alias("distinct_values"),
            (F.max(F.length(value)) if is_text else F.lit(None).cast("int")).alias("longest")))
    return (table.agg(F.array(*profiles).alias("profiles"))
            .select(F.lit(name).alias("table_name"), F.inline("profiles")))


def run_profile_base_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        profile_columns(read_table(spark, tables_dir, name), name) for name in BASE_TABLES])
