"""Ingest landed feed files as they arrive, in whatever order they are read.

A Structured Streaming query reads the landed-file table; each micro-batch
is handled by ``foreachBatch``:

1. files are decoded and parsed, and kept so under the batch's id, with what
   their feed's load rules say of each;
2. statuses follow from all files so far, in landing order (landed_at, file_id): a
   file is 'rejected' when it does not load, 'unchanged' when its fingerprint equals
   that of the last loaded file of its feed, else 'loaded';
3. where the last loaded file of a feed is now another one, it replaces the feed's
   base table as a new table version (atomic for readers). That may be a file read
   long ago: one that landed between two equal files makes the second a change.

An older snapshot that is read late thus never replaces a newer one. The streaming
checkpoint records which files were consumed, so a restart neither reprocesses nor
skips a file; a batch handled again overwrites what it kept, and a run with no new
file is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.plans.feeds import landing_statuses
from dosemart.schemas import FEED_FILES_SCHEMA, FEEDS, LOOKUP_KEYS
from dosemart.session import fresh_work_dir
from dosemart.sinks import Warehouse
from dosemart.sinks.tables import read_or_empty
from dosemart.sources.landing import BINARY_FILE_SCHEMA, as_landed_files, default_manifest
from dosemart.sources.records import parse_files
from dosemart.sources.typed import file_loads, per_feed, typed_rows

FINGERPRINTS = "feed_fingerprints"


class ArrivalIngest:
    """The per-batch handler, bound to a warehouse of base tables."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, f"{work_dir}/tables")
        self.parsed_dir, self.checked_dir = f"{work_dir}/parsed", f"{work_dir}/checked"

    def _keep(self, df: DataFrame, path: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_files(batch).drop("text", "content")
        self._keep(parsed, self.parsed_dir, batch_id)
        kept = read_or_empty(self.spark, self.parsed_dir, parsed.schema.add("batch_id", "long"))
        checks = kept.where(F.col("batch_id") == batch_id).select(
            "file_id", "md5", F.size("kept").cast("long").alias("rows"),
            per_feed(file_loads).otherwise(F.lit(False)).alias("loads"))
        self._keep(batch.select("file_id", "feed", "landed_at").join(checks, "file_id", "left")
                   .withColumn("loads", F.coalesce("loads", F.lit(False))), self.checked_dir, batch_id)
        if self.warehouse.exists(FINGERPRINTS):
            stored = self.warehouse.read(FINGERPRINTS)
        else:
            stored = self.spark.createDataFrame([], "feed string, file_id bigint, md5 string")
        newest = (self._checked().where(F.col("status") == "loaded").groupBy("feed")
                  .agg(F.max_by(F.struct("file_id", "md5"), F.struct("landed_at", "file_id")).alias("f"))
                  .select("feed", "f.file_id", "f.md5"))
        # One row per feed at most: the set of tables to replace.
        rows = newest.join(stored.select("feed", "file_id"), ["feed", "file_id"], "left_anti").collect()
        for row in rows:
            feed = FEEDS[row["feed"]]
            files = self.spark.createDataFrame([(row["file_id"],)], "file_id bigint")
            self.warehouse.replace(typed_rows(kept, feed, files), feed.table, LOOKUP_KEYS.get(feed.table))
        if rows:
            loaded = self.spark.createDataFrame(rows, stored.schema)
            self.warehouse.replace(stored.join(loaded, "feed", "left_anti").union(loaded), FINGERPRINTS)

    def _checked(self) -> DataFrame:
        return landing_statuses(self.spark.read.parquet(self.checked_dir))

    def statuses(self) -> DataFrame:
        """Status of every file so far."""
        return self._checked().select("file_id", "feed", "status", "data_rows")


def ingest_on_arrival(spark: SparkSession, landing_dir: str, work_dir: str,
                      glob: str = "*.parquet", files_per_batch: int = 8) -> DataFrame:
    """Consume every landed-file table file under ``landing_dir`` not yet seen
    by the checkpoint in ``work_dir``; return the statuses of all files so far."""
    ingest = ArrivalIngest(spark, work_dir)
    landed = (spark.readStream.schema(FEED_FILES_SCHEMA)
              .option("pathGlobFilter", glob)
              .option("recursiveFileLookup", True)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (landed.writeStream
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(ingest.handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return ingest.statuses()


def ingest_csv_on_arrival(spark: SparkSession, landing_dir: str, work_dir: str,
                          manifest: DataFrame | None = None, glob: str = "*.csv",
                          files_per_batch: int = 64) -> DataFrame:
    """As :func:`ingest_on_arrival`, watching a folder of raw CSV files.

    The ``binaryFile`` source streams each new file once (one row per file);
    its feed comes from the folder it landed in, through the manifest.
    """
    ingest = ArrivalIngest(spark, work_dir)
    files = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
             .option("pathGlobFilter", glob)
             .option("recursiveFileLookup", True)
             .option("maxFilesPerTrigger", files_per_batch)
             .load(landing_dir))
    landed = as_landed_files(files, manifest if manifest is not None
                             else default_manifest(spark))
    query = (landed.writeStream
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .foreachBatch(ingest.handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return ingest.statuses()


def run_ingest_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stored landed-file table as one arrival."""
    return ingest_on_arrival(spark, f"{tables_dir.rstrip('/')}/feed_files.parquet",
                             fresh_work_dir(spark, "arrival"))
