"""Jobs over the landed feed files: detection, parsing, change tracking,
typed loads, quarantine, transformation and the dated archive.

Everything per file (decoding, sniffing, parsing, checks) is a column
expression on the row that holds the file. Ordering questions - which file
came before which in a feed - are answered over one narrow metadata row
per file (file id, feed, landing time, fingerprint), never over file
contents, with range-partitioned scans (:mod:`dosemart.operators.ordered`)
so a feed with very many files is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosemart.functions import utc_date, utc_text
from dosemart.operators import max_before, previous_value
from dosemart.schemas import FEEDS, LOOKUP_KEYS
from dosemart.session import fresh_work_dir
from dosemart.sinks import Warehouse, archive_snapshots, write_csv
from dosemart.sources import charset, delimiter, records, typed
from dosemart.sources.tables import read_table

_LANDING_ORDER = ["landed_at", "file_id"]


def sniff_delimiter(feed_files: DataFrame) -> DataFrame:
    """Delimiter of each decodable file, tested on every line."""
    return (charset.decode_files(feed_files)
            .select("file_id", "feed", delimiter.sniff(F.col("text")).alias("sep")))


def sniff_delimiter_head(feed_files: DataFrame, n: int = 5) -> DataFrame:
    """Delimiter of each decodable file, tested on its first ``n`` lines."""
    return (charset.decode_files(feed_files)
            .select("file_id", "feed", delimiter.sniff_head(F.col("text"), n).alias("sep")))


def fetch_changed_feeds(feed_files: DataFrame, failures_path: str | None = None) -> DataFrame:
    """Decodable files whose text differs from the previous decodable file of the feed.

    A new table at ``failures_path`` names the files that cannot be decoded."""
    if failures_path is not None:
        failed_files(feed_files).write.parquet(failures_path)
    meta = charset.decode_files(feed_files).select("file_id", "feed", "landed_at",
                                                   "encoding", "md5")
    return (previous_value(meta, ["feed"], _LANDING_ORDER, "md5", "_previous")
            .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("md5")))
            .select("file_id", "feed", "landed_at", "encoding", "md5"))


def landing_statuses(files: DataFrame, last_loaded: DataFrame | None = None) -> DataFrame:
    """``files`` (file_id, feed, landed_at, md5, loads, rows) with each file's ``status``
    and ``data_rows``, in landing order within its feed.

    'rejected': it does not load; 'unchanged': its text is that of the last loaded file
    before it; else 'loaded', with its number of records. ``last_loaded`` (feed, md5) holds the
    fingerprints of earlier loads, a row for each feed at most.
    """
    before = previous_value(files, ["feed", "loads"], _LANDING_ORDER, "md5", "_last")
    if last_loaded is not None:
        earlier = last_loaded.select("feed", F.col("md5").alias("_earlier"))
        before = (before.join(F.broadcast(earlier), "feed", "left")
                  .withColumn("_last", F.coalesce("_last", "_earlier")).drop("_earlier"))
    status = (F.when(~F.col("loads"), "rejected").when(F.col("md5") == F.col("_last"), "unchanged")
              .otherwise("loaded"))
    return (before.withColumn("status", status).drop("_last")
            .withColumn("data_rows", F.when(F.col("status") == "loaded", F.col("rows"))))


def failed_files(feed_files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """``file_id, feed, path, reason`` of files that cannot be decoded and, given the
    ``parsed`` files, of those without a data row."""
    broken = (charset.with_encoding(feed_files).where(~F.col("decodable"))
              .select("file_id", "feed", "path", F.lit("undecodable").alias("reason")))
    if parsed is None:
        return broken
    return broken.union(parsed.where(F.size("kept") == 0)
                        .select("file_id", "feed", "path", F.lit("no_data_row")))


def changed_feeds(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Fingerprints (feed, md5) of ``current`` not stored in ``previous``."""
    return current.join(previous.select("feed", "md5"), ["feed", "md5"], "left_anti")


def feed_file_audit(feed_files: DataFrame) -> DataFrame:
    """Per feed: volume, undecodable and empty files, repeats and late landings."""
    enc = charset.with_encoding(feed_files).select(
        "file_id", "feed", "landed_at", "decodable", F.length("content").alias("bytes"))
    files = (max_before(enc, ["feed"], ["file_id"], "landed_at", "_latest_before")
             .groupBy("feed")
             .agg(F.count(F.lit(1)).alias("files"),
                  F.sum("bytes").cast("long").alias("bytes"),
                  F.count(F.when(~F.col("decodable"), 1)).alias("undecodable"),
                  F.min("landed_at").alias("first_landed"),
                  F.max("landed_at").alias("last_landed"),
                  F.count(F.when(F.col("landed_at") < F.col("_latest_before"), 1))
                  .alias("late_landings")))
    parsed = records.parsed_feed_files(feed_files)
    meta = parsed.select("feed", "landed_at", "file_id", "md5", F.size("kept").alias("n"))
    decodable = (previous_value(meta, ["feed"], _LANDING_ORDER, "md5", "_previous")
                 .groupBy("feed")
                 .agg(F.count(F.when(F.col("n") == 0, 1)).alias("empty"),
                      F.count(F.when(F.col("md5") == F.col("_previous"), 1)).alias("repeats")))
    return (files.join(decodable, "feed", "left")
            .select("feed", "files", "bytes", "undecodable",
                    F.coalesce("empty", F.lit(0)).alias("empty"),
                    F.coalesce("repeats", F.lit(0)).alias("repeats"),
                    "first_landed", "last_landed", "late_landings"))


def snapshot_rows(feed_files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Each feed's snapshot per run date: the rows of its latest loadable file.

    The run date is the UTC date of landing; the chosen file is the latest
    (landed_at, file_id) decodable file of that date with at least one record.
    """
    if parsed is None:
        parsed = records.parsed_feed_files(feed_files)
    chosen = (parsed.where(F.size("kept") > 0)
              .groupBy("feed", utc_date(F.col("landed_at")).alias("execution_date"))
              .agg(F.max_by("file_id", F.struct(*_LANDING_ORDER)).alias("file_id")))
    rows = records.explode_kept(parsed.join(chosen, ["feed", "file_id"]),
                                "feed", "execution_date", "file_id")
    return rows.select("feed", "execution_date", "file_id", "row_no",
                       F.col("rec.fields").alias("fields"))


def archive_feed_snapshots(feed_files: DataFrame, archive_dir: str) -> DataFrame:
    """Write the dated snapshots to the archive and return the archive's rows."""
    archive_snapshots(snapshot_rows(feed_files), archive_dir)
    return (feed_files.sparkSession.read.parquet(archive_dir)
            .select("feed", "execution_date", "file_id", "row_no", "fields"))


def snapshot_diff_by_feed(snapshots: DataFrame) -> DataFrame:
    """Records added, removed and kept between consecutive snapshots of a feed.

    Snapshots are multisets of field arrays; a record's identity is its
    JSON text, so NULL elements compare equal. Counts per (snapshot,
    record) meet the previous snapshot's counts in one shuffle join.
    """
    keyed = snapshots.select("feed", "execution_date",
                             F.to_json("fields").alias("record"))
    counts = keyed.groupBy("feed", "execution_date", "record").agg(
        F.count(F.lit(1)).alias("c"))
    sizes = counts.groupBy("feed", "execution_date").agg(F.sum("c").alias("size"))
    order = Window.partitionBy("feed").orderBy("execution_date")
    pairs = (sizes.withColumn("previous_date", F.lag("execution_date").over(order))
             .withColumn("previous_size", F.lag("size").over(order))
             .where(F.col("previous_date").isNotNull()))
    cur = counts.alias("cur")
    prev = counts.select("feed", F.col("execution_date").alias("previous_date"),
                         "record", F.col("c").alias("pc"))
    kept = (cur.join(pairs.select("feed", "execution_date", "previous_date"),
                     ["feed", "execution_date"])
            .join(prev, ["feed", "previous_date", "record"])
            .groupBy("feed", "execution_date")
            .agg(F.sum(F.least("c", "pc")).alias("kept")))
    return (pairs.join(kept, ["feed", "execution_date"], "left")
            .select("feed", "execution_date", "previous_date",
                    (F.col("size") - F.coalesce("kept", F.lit(0))).cast("long").alias("added"),
                    (F.col("previous_size") - F.coalesce("kept", F.lit(0))).cast("long")
                    .alias("removed"),
                    F.coalesce("kept", F.lit(0)).cast("long").alias("kept")))


def transformed_rows(parsed: DataFrame) -> DataFrame:
    """Row number first, source fields (no index, no execution_date), run time."""
    parsed = parsed.where(F.size("kept") > 0)
    rows = records.explode_kept(parsed, "file_id", "feed", "header", "landed_at")
    not_run_date = F.filter(
        F.col("rec.fields"),
        lambda x, i: F.coalesce(F.try_element_at(F.col("header"), i + 1)
                                != F.lit("execution_date"), F.lit(True)))
    return rows.select("file_id", "feed", F.col("row_no").alias("id"),
                       not_run_date.alias("fields"),
                       utc_text(F.col("landed_at")).alias("execution_date"))


def write_transformed(transformed: DataFrame, out_dir: str) -> None:
    """One CSV folder per feed and row layout: id, the fields, run time.

    Rows whose width matches the feed's registered columns go to
    ``out_dir/<feed>`` under those column names; rows of any other width
    (a file with a different header) go to ``out_dir/<feed>_width<k>`` with
    positional names, so every transformed row is written.
    """
    # Distinct (feed, width) pairs: a handful of layouts, never data rows.
    layouts = (transformed.select("feed", F.size("fields").alias("w")).distinct()
               .collect())
    for layout in layouts:
        feed, width = layout["feed"], layout["w"]
        spec = FEEDS.get(feed)
        if spec is not None and spec.width == width:
            names, folder = spec.column_names, f"{out_dir}/{feed}"
        else:
            names = [f"field_{i + 1}" for i in range(width)]
            folder = f"{out_dir}/{feed}_width{width}"
        cols = [F.col("id")]
        cols += [F.try_element_at("fields", F.lit(i + 1)).alias(name)
                 for i, name in enumerate(names)]
        cols.append(F.col("execution_date"))
        subset = transformed.where((F.col("feed") == feed) & (F.size("fields") == width))
        write_csv(subset.select(*cols), folder)


def transform_feed_files(feed_files: DataFrame, out_dir: str | None = None,
                         strict: bool = False) -> DataFrame:
    """The transformed rows, written as CSV to the new folder ``out_dir`` if given.

    Files that give no rows are named: in the table ``out_dir/_failures`` or, with
    ``strict``, in the error that then ends the job."""
    if strict:
        charset.require_decodable(feed_files)
        records.require_non_empty(feed_files)
    parsed = records.parsed_feed_files(feed_files)
    rows = transformed_rows(parsed)
    if out_dir is not None:
        write_transformed(rows, out_dir)
        failed_files(feed_files, parsed).write.parquet(f"{out_dir}/_failures")
    return rows


def feed_failures(feed_files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Every landed file that cannot become its feed's table, with the reason.

    Reasons, first that applies: 'undecodable', 'no_data_row', 'bad_header'
    (header width differs from the feed's), 'bad_value' (a field does not
    read as its column's type). A daily run uses it to name failing files.
    """
    enc = charset.with_encoding(feed_files).select("file_id", "feed", "path", "landed_at",
                                                   "decodable")
    if parsed is None:
        parsed = records.parsed_feed_files(feed_files)
    parsed = parsed.where(F.col("feed").isin(*FEEDS))
    width_ok = typed.per_feed(lambda f: F.col("width") == F.lit(f.width))
    loads = typed.per_feed(typed.file_loads)
    checks = parsed.select("file_id", F.size("kept").alias("n"), width_ok.alias("width_ok"),
                           loads.alias("loads"))
    reason = (F.when(~F.col("decodable"), F.lit("undecodable"))
              .when(F.col("n") == 0, F.lit("no_data_row"))
              .when(~F.col("width_ok"), F.lit("bad_header"))
              .when(~F.col("loads"), F.lit("bad_value")))
    return (enc.join(checks, "file_id", "left")
            .select("file_id", "feed", "path", "landed_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def load_feed_table(feed_files: DataFrame, feed_name: str, warehouse: Warehouse) -> DataFrame:
    """The feed's typed table, replaced by the newest file that loads.

    All values of a file are checked before the table is touched. If no file loads, the
    previous table stays; without one, an empty table is made. The table
    ``<feed>_failures`` names each file that failed, those without a data row included.
    """
    feed = FEEDS[feed_name]
    files = feed_files.where(F.col("feed") == feed.name)
    parsed = records.parsed_feed_files(files)
    newest = typed.latest_loading_file(typed.file_verdicts(parsed, feed))
    if not warehouse.exists(feed.table) or not newest.isEmpty():
        warehouse.replace(typed.typed_rows(parsed, feed, newest), feed.table,
                          LOOKUP_KEYS.get(feed.table))
    warehouse.replace(feed_failures(files, parsed), f"{feed.name}_failures")
    return warehouse.read(feed.table)


def feed_freshness(feed_files: DataFrame) -> DataFrame:
    """Per feed: the newest landed file, the newest file that loads, and the
    days the loadable data lags behind the newest landing."""
    parsed = records.parsed_feed_files(feed_files.where(F.col("feed").isin(*FEEDS)))
    loads = typed.per_feed(typed.file_loads)
    loadable = (parsed.where(loads)
                .groupBy("feed")
                .agg(F.max_by(F.struct("file_id", "landed_at"),
                              F.struct(*_LANDING_ORDER)).alias("l"))
                .select("feed", F.col("l.file_id").alias("loaded_file_id"),
                        F.col("l.landed_at").alias("loaded_landed_at")))
    landed = (feed_files.groupBy("feed")
              .agg(F.max_by(F.struct("file_id", "landed_at"),
                            F.struct(*_LANDING_ORDER)).alias("n"))
              .select("feed", F.col("n.file_id").alias("newest_file_id"),
                      F.col("n.landed_at").alias("newest_landed_at")))
    lag = F.datediff(utc_date(F.col("newest_landed_at")), utc_date(F.col("loaded_landed_at")))
    return (landed.join(loadable, "feed", "left")
            .select("feed", "newest_file_id", "newest_landed_at", "loaded_file_id",
                    "loaded_landed_at", lag.alias("lag_days")))


def _feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def run_detect_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charset.detect_encoding(_feed_files(spark, tables_dir))


def run_decode_to_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charset.decode_to_utf8(_feed_files(spark, tables_dir))


def run_fingerprint_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charset.fingerprint_files(_feed_files(spark, tables_dir))


def run_sniff_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sniff_delimiter(_feed_files(spark, tables_dir))


def run_sniff_delimiter_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sniff_delimiter_head(_feed_files(spark, tables_dir))


def run_stage_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.stage_feed_rows(_feed_files(spark, tables_dir))


def run_number_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.number_feed_rows(_feed_files(spark, tables_dir))


def run_require_non_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.files_without_rows(_feed_files(spark, tables_dir))


def run_read_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.inferred_types(_feed_files(spark, tables_dir))


def run_fetch_changed_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_changed_feeds(_feed_files(spark, tables_dir), fresh_work_dir(spark, "undecodable"))


def run_feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_file_audit(_feed_files(spark, tables_dir))


def run_rejected_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed.rejected_feed_records(_feed_files(spark, tables_dir))


def run_archive_feed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_feed_snapshots(_feed_files(spark, tables_dir),
                                  fresh_work_dir(spark, "archive"))


def run_snapshot_diff_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_diff_by_feed(snapshot_rows(_feed_files(spark, tables_dir)))


def run_transform_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform_feed_files(_feed_files(spark, tables_dir),
                                out_dir=fresh_work_dir(spark, "transformed"))


def run_feed_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_failures(_feed_files(spark, tables_dir))


def run_feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_freshness(_feed_files(spark, tables_dir))


def _loaded(spark: SparkSession, tables_dir: str, feed_name: str) -> DataFrame:
    return load_feed_table(_feed_files(spark, tables_dir), feed_name,
                           Warehouse(spark, fresh_work_dir(spark, "loads")))


def run_load_appointments_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir, "appointments")


def run_load_centres_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir, "centres")


def run_load_allocations_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir, "allocations")


def run_load_geo_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir, "geo")


def run_load_stock_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir, "stock")


def run_load_coverage_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded(spark, tables_dir, "coverage")
