"""A daily refresh that handles each landed file once and rebuilds only what it changed.

A start takes the files that the ledger does not list yet. All are fingerprinted; only texts
that no earlier file had are parsed, and those that load again. One run per day of
landing then replaces the typed tables of the feeds that loaded, and the marts that read
them. Each run publishes its tables as one set.

A start may have to catch up on years of days, so each table is written for all of its runs in
one job, as numbered editions. Files enter the ledger last: a start that breaks off
is taken up at the first run that lacks a mart.
"""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosemart.functions import fails_as_int, utc_date
from dosemart.functions.numbers import INT_MAX, INT_MIN
from dosemart.plans.calendar import dim_date
from dosemart.plans.datamart import aggreg_count_vax, dim_center, dim_geo, overload_appointment_monitoring
from dosemart.plans.feeds import landing_statuses
from dosemart.schemas import FEEDS, LOOKUP_KEYS
from dosemart.session import fresh_work_dir, stored
from dosemart.sinks import Warehouse
from dosemart.sinks.tables import EDITION, read_or_empty
from dosemart.sources.charset import decoded_text, fingerprint, with_encoding
from dosemart.sources.records import explode_kept, parsed_feed_files
from dosemart.sources.tables import read_table
from dosemart.sources.typed import file_loads, per_feed, typed_record

#: The feeds whose tables each mart reads.
MARTS = {
    "dim_center": ("centres",),
    "dim_geo": ("centres", "geo"),
    "aggreg_count_vax": ("centres", "appointments"),
    "overload_appointment_monitoring": ("appointments", "allocations"),
}
#: Tables and marts that are written side by side: each is small beside the cluster.
_SIDE_BY_SIDE = 4
#: Errors that lie in the data of a mart, not in the cluster.
_DATA_ERRORS = ("USER_RAISED_EXCEPTION", "ARITHMETIC_OVERFLOW", "CAST_OVERFLOW", "CAST_INVALID_INPUT")

_LEDGER = ("file_id long, feed string, landed_at timestamp, md5 string, loads boolean, rows long, status string,"
           " data_rows long, run_date date, started long")
_LOG = "run_date date, mart string, sources array<long>, status string, logged long"
_SETS = ("published long, run_date date,"
         " tables array<struct<table_name: string, version: string, sources: array<long>, rows: long>>")


@dataclass
class _Run:
    """One day: the files it loads and, of every feed loaded so far, the file and the edition
    of its table. Edition -1 is the table as it was before this start."""
    day: dt.date
    loaded: dict[str, int]
    sources: dict[str, int]
    editions: dict[str, int]

    def due(self) -> list[str]:
        return [mart for mart, feeds in MARTS.items()
                if set(feeds) & self.loaded.keys() and set(feeds) <= self.sources.keys()]

    def of(self, mart: str) -> list[int]:
        return sorted(self.sources[feed] for feed in MARTS[mart])


class IncrementalRefresh:
    """The refreshed tables under ``root``, with their archive, ledger, log and published sets."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.warehouse = Warehouse(spark, f"{self.root}/tables")
        self.archive_dir = f"{self.root}/archive"
        self._runs: list[_Run] = []
        self._written: dict[str, str] = {}  # table or mart: the folder of its editions
        self._failed: dict[str, set[int]] = {}  # mart: the runs in which it fails

    def _table(self, name: str, schema: str) -> DataFrame:
        # The schema as Spark itself writes it down: a table that is not there yet has the same.
        return read_or_empty(self.spark, f"{self.root}/{name}", self.spark.createDataFrame([], schema).schema)

    def ledger(self) -> DataFrame:
        """Every handled file with its fingerprint, status and run."""
        return self._table("ledger", _LEDGER)

    def log(self) -> DataFrame:
        """``run_date, mart, sources, status``: what each run rebuilt, from which files."""
        return (self._table("log", _LOG).groupBy("run_date", "mart")
                .agg(F.max_by(F.struct("sources", "status"), "logged").alias("last"))
                .select("run_date", "mart", "last.sources", "last.status"))

    def start(self, feed_files: DataFrame) -> None:
        """Handle all files of ``feed_files`` that are not in the ledger.

        A file that landed before the last handled day, but comes now, belongs to that
        day: its run is then done again.
        """
        started, ledger = time.time_ns(), stored(self.ledger(), "ledger")
        text = decoded_text(F.col("content"), F.col("encoding"), F.col("decodable"))
        new = stored(with_encoding(feed_files.join(ledger.select("file_id"), "file_id", "left_anti"))
                     .select("file_id", "feed", "landed_at", fingerprint(text).alias("md5")), "fingerprints")
        if new.isEmpty():
            return
        seen = ledger.where("md5 is not null").groupBy("feed", "md5").agg(F.max("loads").alias("loads"),
                                                                          F.max("rows").alias("rows"))
        parsed = self._parsed(feed_files, new.join(seen, ["feed", "md5"], "left_anti"))
        verdicts = seen.union(parsed.select("feed", "md5", per_feed(file_loads).otherwise(F.lit(False)),
                                            F.size("kept").cast("long")))
        checked = (new.join(verdicts, ["feed", "md5"], "left").withColumn("loads", F.coalesce("loads", F.lit(False)))
                   .select("file_id", "feed", "landed_at", "md5", "loads", "rows"))
        # One row per feed at most.
        last = (ledger.where("status = 'loaded'").groupBy("feed")
                .agg(F.max_by(F.struct("md5", "file_id"), F.struct("run_date", "started", "landed_at", "file_id")).alias("f"))
                .select("feed", "f.*")).collect()
        known = self.spark.createDataFrame([(r["feed"], r["md5"]) for r in last], "feed string, md5 string")
        last_day = ledger.agg(F.max("run_date")).first()[0]
        run_date = F.greatest(utc_date(F.col("landed_at")), F.lit(last_day).cast("date"))
        files = stored(landing_statuses(checked, known).withColumns({"run_date": run_date, "started": F.lit(started)})
                       .select(self.ledger().columns), "statuses")

        loaded = files.where("status = 'loaded'")
        again = loaded.join(parsed.select("feed", "md5"), ["feed", "md5"], "left_anti")
        if not again.isEmpty():
            parsed = parsed.union(self._parsed(feed_files, again))
        contents = parsed.drop("file_id", "path", "landed_at").join(
            loaded.select("file_id", "feed", "md5", "landed_at", "run_date"), ["feed", "md5"])
        self._archive(contents)

        # At most one row per feed and day.
        winners = (loaded.groupBy("run_date", "feed").agg(F.max_by("file_id", F.struct("landed_at", "file_id")).alias("id"))
                   .orderBy("run_date", "feed").collect())
        self._runs = self._planned(winners, {r["feed"]: r["file_id"] for r in last})
        self._written, self._failed = {}, {}
        self.warehouse.create_if_absent(dim_date(self.spark), "dim_date")
        self._load(contents)
        broken = self._build_all()
        unbuilt = [i for i, run in enumerate(self._runs) if broken.keys() & set(run.due())]
        done = self._runs[:unbuilt[0]] if unbuilt else self._runs
        self._finish(done)
        (files.where(F.col("run_date") < F.lit(self._runs[unbuilt[0]].day)) if unbuilt else files) \
            .write.mode("append").parquet(f"{self.root}/ledger")
        for error in broken.values():
            raise error

    def _planned(self, winners: list, sources: dict[str, int]) -> list[_Run]:
        runs, editions = [], {feed: -1 for feed in sources}
        for day, rows in groupby(winners, key=lambda r: r["run_date"]):
            loaded = {r["feed"]: r["id"] for r in rows}
            sources, editions = sources | loaded, editions | {feed: len(runs) for feed in loaded}
            runs.append(_Run(day, loaded, sources, editions))
        return runs

    def _parsed(self, feed_files: DataFrame, files: DataFrame) -> DataFrame:
        """One parsed file for each different text of ``files``."""
        one = files.where("md5 is not null").groupBy("feed", "md5").agg(F.min("file_id").alias("file_id"))
        return parsed_feed_files(feed_files.join(one.select("file_id"), "file_id", "left_semi"))

    def _archive(self, contents: DataFrame) -> None:
        rows = explode_kept(contents, "feed", "run_date", "file_id").select(
            "feed", F.col("run_date").alias("execution_date"), "file_id", "row_no", F.col("rec.fields").alias("fields"))
        keys = ("feed", "execution_date", "file_id")
        self._write(rows.hint("rebalance", *keys), self.archive_dir, *keys)

    def _write(self, df: DataFrame, path: str, *keys: str) -> None:
        """Replace the partitions of ``df`` and leave all others."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path))

    def _load(self, contents: DataFrame) -> None:
        """Write the typed table of each feed, with an edition for every run that loads it."""
        def load(feed: str) -> None:
            chosen = self.spark.createDataFrame([(run.loaded[feed], i) for i, run in enumerate(self._runs)
                                                 if feed in run.loaded], f"file_id long, {EDITION} int")
            rows = explode_kept(contents.where(F.col("feed") == feed).join(F.broadcast(chosen), "file_id"),
                                EDITION, "landed_at").select(EDITION, *typed_record(FEEDS[feed]))
            self._write_editions(rows, FEEDS[feed].table)

        with ThreadPoolExecutor(_SIDE_BY_SIDE) as pool:
            list(pool.map(load, {feed for run in self._runs for feed in run.loaded}))

    def _write_editions(self, df: DataFrame, table: str) -> None:
        self._written[table] = self.warehouse.write(df, table, [EDITION, *LOOKUP_KEYS.get(table, [])])

    def _build_all(self) -> dict[str, Exception]:
        """Build the marts that are due in any run; the errors of those that broke off."""
        def build(mart: str) -> Exception | None:
            try:
                self._build(mart)
            except Exception as error:
                return error

        due = [mart for mart in MARTS if any(mart in run.due() for run in self._runs)]
        with ThreadPoolExecutor(_SIDE_BY_SIDE) as pool:
            return {mart: error for mart, error in zip(due, pool.map(build, due)) if error}

    def _build(self, mart: str) -> None:
        """Write the mart of each run in which it is due and doesn't fail."""
        runs = {i for i, run in enumerate(self._runs) if mart in run.due()}
        failed = self._failed[mart] = set()
        if mart == "overload_appointment_monitoring":
            # Every measure text counts, also of allocations that match no booking.
            unreadable = {r[0] for r in self._editions("allocations").groupBy(EDITION)
                          .agg(F.bool_or(fails_as_int(F.col("doses_allouees")) | fails_as_int(F.col("rdv_pris"))).alias("bad"))
                          .where("bad").collect()}
            failed |= {i for i in runs if self._runs[i].editions["allocations"] in unreadable}
        try:
            self._write_editions(self._mart(mart, runs - failed), mart)
        except PySparkException as error:
            if not any(kind in str(error) for kind in _DATA_ERRORS):
                raise
            # Some total is too large for its column: find the runs that have one.
            wide = self._mart(mart, runs - failed, total=lambda total, _: total.cast("long"))
            totals = [c for c, kind in wide.dtypes if kind == "bigint"]
            beyond = F.greatest(F.lit(False), *[~F.col(c).between(INT_MIN, INT_MAX) for c in totals])
            failed |= {r[0] for r in wide.where(beyond).select(EDITION).distinct().collect()}
            self._write_editions(self._mart(mart, runs - failed), mart)

    def _editions(self, feed: str) -> DataFrame:
        """All editions of a feed's table that the runs of this start read."""
        table, parts = FEEDS[feed].table, []
        if table in self._written:
            parts.append(self.spark.read.parquet(f"{self.warehouse.root}/{table}/{self._written[table]}"))
        if any(run.editions.get(feed) == -1 for run in self._runs):
            parts.append(self.warehouse.read(table).withColumn(EDITION, F.lit(-1)))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def _mart(self, mart: str, runs: set[int], **options) -> DataFrame:
        """The mart of each of ``runs``, numbered by run."""
        def tables(feed: str) -> DataFrame:
            used = self.spark.createDataFrame([(self._runs[i].editions[feed], i) for i in sorted(runs)], "_used int, _run int")
            table = self._editions(feed).withColumnRenamed(EDITION, "_used")
            return table.join(F.broadcast(used), "_used").drop("_used").withColumnRenamed("_run", EDITION)

        inputs = [tables(feed) for feed in MARTS[mart]]
        if mart == "overload_appointment_monitoring":
            return overload_appointment_monitoring(*inputs, self.warehouse.read("dim_date"), by=[EDITION], **options)
        plan = {"dim_center": dim_center, "dim_geo": dim_geo, "aggreg_count_vax": aggreg_count_vax}[mart]
        return plan(*inputs, by=[EDITION], **options)

    def _finish(self, runs: list[_Run]) -> None:
        """Put the tables of these runs in force, log their marts and publish their sets."""
        if not runs:
            return
        statuses = {r["mart"]: r["status"] for r in self.log().groupBy("mart")
                    .agg(F.max_by("status", "run_date").alias("status")).collect()}
        current = {name: self.warehouse.current_version(name)
                   for name in [*statuses, *(FEEDS[feed].table for feed in runs[-1].sources)]}
        versions, log, sets, now = [], [], [], time.time_ns()
        for i, run in enumerate(runs):
            due = {mart: "failed" if i in self._failed.get(mart, ()) else "rebuilt" for mart in run.due()}
            new = [FEEDS[feed].table for feed in run.loaded] + [mart for mart in due if due[mart] == "rebuilt"]
            versions += [(name, f"{self._written[name]}/{i}") for name in new]
            current |= dict(versions[len(versions) - len(new):])
            log += [(run.day, mart, run.of(mart), status, now) for mart, status in due.items()]
            statuses |= due
            if "failed" not in statuses.values():
                tables = {FEEDS[feed].table: [file] for feed, file in run.sources.items()} | {m: run.of(m) for m in statuses}
                sets.append((run.day, [(name, current[name], files) for name, files in tables.items()]))
        rows = self._counted({(name, version) for _, tables in sets for name, version, _ in tables})
        self.warehouse.make_current(versions)
        if log:
            self.spark.createDataFrame(log, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self._show([(day, [(name, version, files, rows[name, version]) for name, version, files in tables])
                    for day, tables in sets])

    # Published sets: one row names a version of every table, so readers see all change at once.

    def _counted(self, versions: set[tuple[str, str]]) -> dict[tuple[str, str], int]:
        """The number of rows of each version, with one job for all editions in a folder."""
        def count(folder: tuple[str, str]) -> dict[tuple[str, str], int]:
            name, path = folder
            table = self.spark.read.parquet(f"{self.warehouse.root}/{name}/{path}")
            if EDITION not in table.columns:
                return {folder: table.count()}
            return {(name, f"{path}/{r[0]}"): r[1] for r in table.groupBy(EDITION).count().collect()}

        folders = {(name, version.partition("/")[0]) for name, version in versions}
        found = dict.fromkeys(versions, 0)
        with ThreadPoolExecutor(_SIDE_BY_SIDE) as pool:
            for counts in pool.map(count, folders):
                found |= counts
        return found

    def _show(self, sets: list[tuple]) -> None:
        """Publish sets (a day and its tables), all at once; readers see the last."""
        if sets:
            now = time.time_ns()
            self.spark.createDataFrame([(now + i, *s) for i, s in enumerate(sets)], _SETS).coalesce(1) \
                .write.mode("append").parquet(f"{self.root}/sets")

    def published(self) -> DataFrame:
        """``run_date, table_name, sources, rows`` of every published set."""
        newest = self._table("sets", _SETS).groupBy("run_date").agg(F.max_by("tables", "published").alias("tables"))
        return (newest.select("run_date", F.explode("tables").alias("t"))
                .select("run_date", "t.table_name", "t.sources", "t.rows"))

    def restore(self, run_date) -> None:
        """Show readers the set of an earlier run again, until the next run publishes one."""
        sets = self._table("sets", _SETS).where(F.col("run_date") == F.lit(run_date))
        found = sets.orderBy(F.desc("published")).first()
        if found is None:
            raise ValueError(f"no set was published on {run_date}")
        self._show([(found["run_date"], found["tables"])])

    def read(self, table: str) -> DataFrame:
        """A table of the set that readers see now."""
        found = self._table("sets", _SETS).orderBy(F.desc("published")).first()
        versions = {t["table_name"]: t["version"] for t in found["tables"]} if found else {}
        if table not in versions:
            raise FileNotFoundError(f"no published table {table} under {self.root}")
        return self.warehouse.read_version(table, versions[table])


def _refreshed(spark: SparkSession, tables_dir: str) -> IncrementalRefresh:
    refresh = IncrementalRefresh(spark, fresh_work_dir(spark, "refresh"))
    refresh.start(read_table(spark, tables_dir, "feed_files"))
    return refresh


def run_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refreshed(spark, tables_dir).log()


def run_publish_refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _refreshed(spark, tables_dir).published()
