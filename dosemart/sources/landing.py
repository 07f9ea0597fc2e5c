"""Scanning landed CSV files from storage into the landed-file table shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dosemart.schemas import FEEDS

# Columns of the binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# The folder a landed file sits in: the path segment before its name.
_PARENT_FOLDER = r"/([^/]+)/[^/]*$"


def default_manifest(spark: SparkSession) -> DataFrame:
    """Each registered feed lands in a folder named after it."""
    return spark.createDataFrame([(name, name) for name in FEEDS], "folder string, feed string")


def as_landed_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """``binaryFile`` rows (path, modificationTime, content) in the landed-file
    shape, with the feed looked up from the file's folder."""
    feeds = F.broadcast(manifest)
    return (files.withColumn("folder", F.regexp_extract("path", _PARENT_FOLDER, 1))
            .join(feeds, "folder")
            .select(F.xxhash64("path").alias("file_id"), "feed", "path",
                    F.col("modificationTime").alias("landed_at"), "content"))


def scan_feeds(spark: SparkSession, folder: str, manifest: DataFrame | None = None,
               glob: str = "*.csv") -> DataFrame:
    """Landed files under ``folder`` as (file_id, feed, path, landed_at, content).

    Files are read with the ``binaryFile`` source (one row per file, only
    names matching ``glob``); a file's feed is looked up from the folder it
    sits in through the manifest (folder, feed), an equi-join against one
    row per feed, so it is broadcast. The file id is a stable hash of the
    path and the landing time is the file's modification time.
    """
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True)
             .load(folder))
    return as_landed_files(files, manifest if manifest is not None
                           else default_manifest(spark))
