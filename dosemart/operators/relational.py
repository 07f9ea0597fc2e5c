"""Relational building blocks shared by the datamart and the analyses."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosemart.functions import as_decimal_text, left_prefix


# Column metadata on ``id`` that marks a bookings table already free of copies.
UNIQUE_IDS = "dosemart.unique_ids"


def mark_unique_ids(df: DataFrame) -> DataFrame:
    """Mark ``id`` as unique per row; Parquet keeps the mark with the schema."""
    others = [c for c in df.columns if c != "id"]
    return df.select(F.col("id").alias("id", metadata={UNIQUE_IDS: True}), *others)


def has_unique_ids(df: DataFrame) -> bool:
    return bool(df.schema["id"].metadata.get(UNIQUE_IDS)) if "id" in df.columns else False


#: Bookings whose ids one task compares at a time, in some hundred megabytes.
BOOKINGS_PER_TASK = 1_000_000


def hashed_on_id(bookings: DataFrame) -> DataFrame:
    """The rows with all copies of an id in one partition.

    What is then grouped by id takes memory for every row of a partition. Left to
    itself, Spark sizes partitions by their compressed bytes and never makes more than
    ``spark.sql.shuffle.partitions``, so a large table is cut by its number of rows. Counting
    them reads no column of a stored table.
    """
    parts = -(-bookings.count() // BOOKINGS_PER_TASK)
    few = parts <= bookings.sparkSession.sparkContext.defaultParallelism
    return bookings.repartition("id") if few else bookings.repartition(parts, "id")


def distinct_bookings(appointments: DataFrame, *cols: str) -> DataFrame:
    """One row per booking id, projected to ``id`` and ``cols``.

    A batch loaded twice leaves copies that share their ``id`` and are
    equal in every column, so a distinct over ``id`` plus the columns the
    caller needs removes exactly those copies. Rows are first hashed on
    ``id`` alone: the exchange spreads evenly however skewed centres or
    weeks are, carries only the named columns, and already places all
    copies of an id together, so the distinct runs as one hash aggregate
    after it without a second exchange. (Copies are rare, so a map-side
    partial distinct would only build a hash table of every row;
    ``dropDuplicates(["id"])`` would sort the table twice to keep the first
    value of each text column.) A table written by
    :func:`dosemart.plans.bookings.write_unique_bookings` carries a mark on
    ``id`` and is only projected.
    """
    if has_unique_ids(appointments):
        return appointments.select("id", *cols)
    return hashed_on_id(appointments.select("id", *cols)).distinct()


def join_calendar(df: DataFrame, calendar: DataFrame, date_col: str,
                  how: str = "left") -> DataFrame:
    """Attach calendar labels to each row by its date.

    The calendar holds one row per day of a parameterised range (2,922
    rows for 2018-2025), so its size is bounded and it is broadcast.
    Dates outside the range get NULL labels.
    """
    cal = F.broadcast(calendar)
    return df.join(cal, df[date_col] == cal["jour"], how)


def exclude_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Keep rows whose text does not start with ``prefix``; NULL is dropped."""
    return df.where(left_prefix(F.col(col), len(prefix)) != F.lit(prefix))


def key_equals_gid(key: Column, gid: Column) -> Column:
    """Text key equal to an integer centre number written as decimal text."""
    return key == as_decimal_text(gid)


def sort_desc_nulls_first(df: DataFrame, col: str) -> DataFrame:
    """Order by ``col`` descending with NULLs first (ties unordered)."""
    return df.orderBy(F.desc_nulls_first(col))


def sort_by_hidden_key(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """Order by a column that is not output, descending with NULLs first."""
    return df.orderBy(F.desc_nulls_first(key)).select(*cols)


def stamp_execution_date(df: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """Append the run's logical time as 'yyyy-MM-dd HH:mm:ss' text (UTC),
    replacing a column of that name. A naive ``run_ts`` is read as UTC."""
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=_dt.timezone.utc)
    text = run_ts.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return df.drop("execution_date").withColumn("execution_date", F.lit(text))


# Names a CSV reader gives an unnamed leading index column.
INDEX_COLUMN_NAMES = ("Unnamed: 0", "_c0")


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop an unnamed leading index column if the reader produced one."""
    return df.drop(*[c for c in INDEX_COLUMN_NAMES if c in df.columns])


def distinct_rows(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct over the whole projected row (NULL is a value)."""
    return df.select(*cols).distinct()
