"""Writing tables: atomic replacement, create-once, append and dated archives.

Parquet has no transactions, so a table here is a folder of immutable
versions plus an append-only version log. A replacement writes a complete
new version first and only then appends one log row naming it; readers
take the newest logged version. A job that fails half-way therefore leaves
the previous version in force, and a rerun never sees partial data.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("written_at", T.LongType()),
])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if there is none yet. Any other
    failure to read it is raised: an unreadable table is not an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


#: The column that tells apart the editions of a table that are written together.
EDITION = "_edition"

#: Two appends to one log at a time would clear each other's unfinished files.
_LOGGING = threading.Lock()


class Warehouse:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_versions"
        self._current: dict[str, str] | None = None

    def _log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, _LOG_SCHEMA)

    def _versions_in_force(self) -> dict[str, str]:
        # The log holds one small row per replacement; the newest version of
        # each table is read once and then kept up to date by replace().
        if self._current is None:
            newest = (self._log().groupBy("table")
                      .agg(F.max_by("version", F.struct("written_at", "version"))
                           .alias("version"))
                      .collect())
            self._current = {r["table"]: r["version"] for r in newest}
        return self._current

    def current_version(self, name: str) -> str | None:
        return self._versions_in_force().get(name)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no version under {self.root}")
        return self.read_version(name, version)

    def read_version(self, name: str, version: str) -> DataFrame:
        """Any version of a table; ``folder/number`` is one of the editions in a folder."""
        folder, _, edition = version.partition("/")
        table = self.spark.read.parquet(f"{self.root}/{name}/{folder}")
        return table.where(F.col(EDITION) == int(edition)).drop(EDITION) if edition else table

    def replace(self, df: DataFrame, name: str, sort_by: list[str] | None = None) -> str:
        """Write ``df`` as the table's new version, then make it current.

        Any failure while computing ``df`` (a value that does not cast, an
        overflowing total) aborts the write and leaves the old version.
        ``sort_by`` sorts rows within each written file by lookup keys, so
        Parquet min/max statistics let later filters on them skip row groups
        (no global sort, no extra exchange).
        """
        version = self.write(df, name, sort_by)
        self.make_current([(name, version)])
        return f"{self.root}/{name}/{version}"

    def write(self, df: DataFrame, name: str, sort_by: list[str] | None = None) -> str:
        """Write a new version that is not current yet. ``df`` may hold many editions of the
        table, numbered by ``EDITION``: edition 3 is then the version ``folder/3``."""
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{version}")
        return version

    def make_current(self, versions: list[tuple[str, str]]) -> None:
        """Log pairs of a table and its new version, oldest first: the last of a table is in force."""
        now = time.time_ns()
        rows = [(name, version, now + i) for i, (name, version) in enumerate(versions)]
        entries = self.spark.createDataFrame(rows, _LOG_SCHEMA)
        with _LOGGING:
            entries.coalesce(1).write.mode("append").parquet(self.log_path)
            self._versions_in_force().update(versions)

    def create_if_absent(self, df: DataFrame, name: str) -> bool:
        """Build the table once; later calls leave it alone. True if written."""
        if self.exists(name):
            return False
        self.replace(df, name)
        return True

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to the current version, keeping duplicates."""
        version = self.current_version(name)
        if version is None:
            self.replace(df, name)
            return
        folder, _, edition = version.partition("/")
        if edition:
            df = df.withColumn(EDITION, F.lit(int(edition)))
        df.write.mode("append").parquet(f"{self.root}/{name}/{folder}")

    def versions(self) -> DataFrame:
        """The version log: one row per replacement, oldest first."""
        return self._log().orderBy("written_at", "version")


def archive_snapshots(df: DataFrame, path: str) -> None:
    """Write snapshots partitioned by feed and run date.

    Dynamic partition overwrite replaces only the (feed, execution_date)
    partitions present in ``df``; earlier dates stay untouched, so a rerun
    for a date gives the same rows without duplicates. Rows are rebalanced
    on the partition columns first: adaptive execution packs small
    snapshots into one file and splits a large one across tasks.
    """
    (df.hint("rebalance", "feed", "execution_date")
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("feed", "execution_date")
       .parquet(path))


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """UTF-8 CSV with a header: comma, quotes only where needed, a doubled
    quote inside quotes, NULL as an empty field, spaces kept. The folder
    must not exist yet; nothing already stored is ever replaced."""
    writer = (df.write.mode("errorifexists")
              .option("header", True).option("sep", ",").option("quote", '"')
              .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
              .option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
              .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
              .option("dateFormat", "yyyy-MM-dd"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by :func:`write_csv` back with a declared schema."""
    return (spark.read.schema(schema)
            .option("header", True).option("sep", ",").option("quote", '"')
            .option("escape", '"').option("multiLine", True).option("nullValue", "")
            .option("encoding", "UTF-8").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))
