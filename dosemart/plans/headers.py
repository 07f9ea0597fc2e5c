"""Recognising the columns of landed files by what they hold, whatever their names and order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosemart.operators import max_before
from dosemart.schemas import FEEDS
from dosemart.session import stored
from dosemart.sources import records, typed
from dosemart.sources.tables import read_table

_LANDING_ORDER = ["landed_at", "file_id"]


def model_files(parsed: DataFrame) -> DataFrame:
    """``file_id, model_id``: for each parsed file the last one of its feed before it that loads.

    Whether that one replaced its feed's table or repeated the text of the one that
    did, it holds the same columns.
    """
    loads = typed.per_feed(typed.file_loads).otherwise(F.lit(False))
    files = parsed.select("file_id", "feed", "landed_at", F.when(loads, F.struct(*_LANDING_ORDER)).alias("loaded"))
    return (max_before(files, ["feed"], _LANDING_ORDER, "loaded", "model")
            .where(F.col("model").isNotNull()).select("file_id", F.col("model.file_id").alias("model_id")))


def match_changed_headers(feed_files: DataFrame, least: float = 0.2, clear: float = 2.0) -> DataFrame:
    """``file_id, position, header, column_name``: which column of its feed each column of a file holds.

    A file is compared with the last one of its feed before it that loads. Two columns are
    as alike as the share of their distinct values that both hold. They match if that is at
    least ``least`` and more than ``clear`` times what either has in common with any other
    column; column_name is NULL where no column matches so clearly. Names and
    positions play no part. Files without a record or without an earlier file that loads give no rows.
    """
    parsed = records.parsed_feed_files(feed_files).where(F.size("kept") > 0)
    models = stored(model_files(parsed), "models")
    values = stored(parsed.select("file_id", F.explode("kept").alias("record"))
                    .select("file_id", F.posexplode("record.fields").alias("column", "value"))
                    .where("value is not null").distinct(), "values")
    sizes = values.groupBy("file_id", "column").agg(F.count("*").alias("size"))

    # A value meets itself once for each pair of columns that hold it, however often they do.
    known = values.select(F.col("file_id").alias("model_id"), F.col("column").alias("model_column"), "value")
    shared = (values.join(models, "file_id").join(known, ["model_id", "value"])
              .groupBy("file_id", "column", "model_id", "model_column").agg(F.count("*").alias("shared")))
    known_sizes = sizes.select(F.col("file_id").alias("model_id"), F.col("column").alias("model_column"),
                               F.col("size").alias("model_size"))
    alike = (shared.join(sizes, ["file_id", "column"]).join(known_sizes, ["model_id", "model_column"])
             .withColumn("alike", F.col("shared") / (F.col("size") + F.col("model_size") - F.col("shared"))))

    # One row for each pair of columns of two files: a match leads both its row and its column.
    by = {side: Window.partitionBy("file_id", side).orderBy(F.desc("alike")) for side in ("column", "model_column")}
    clearly = F.col("alike") >= least
    for side, order in by.items():
        alike = alike.withColumns({f"{side}_place": F.row_number().over(order),
                                   f"{side}_next": F.coalesce(F.lead("alike").over(order), F.lit(0.0))})
        clearly = clearly & (F.col(f"{side}_place") == 1) & (F.col("alike") > clear * F.col(f"{side}_next"))
    matches = alike.where(clearly).select("file_id", "column", "model_column")

    names = typed.per_feed(lambda feed: F.array(*map(F.lit, feed.column_names)))
    headers = (parsed.where(F.col("feed").isin(*FEEDS)).join(models, "file_id", "left_semi")
               .select("file_id", names.alias("names"), F.posexplode("header").alias("column", "header")))
    return (headers.join(matches, ["file_id", "column"], "left")
            .select("file_id", (F.col("column") + 1).cast("int").alias("position"), "header",
                    F.get("names", F.col("model_column")).alias("column_name")))


def run_match_changed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_changed_headers(read_table(spark, tables_dir, "feed_files"))
