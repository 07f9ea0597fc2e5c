"""Ordered scans within a key that never put all of a key's rows in one task.

"The previous file of the same feed", "the latest landing among files with a
smaller id" or "the running total of a source" are window questions, but a
window partitioned by the key alone sends every row of a key to one task, and
one key may hold a large share of the rows. Here rows are range-partitioned on
(key, order): a big key spans many ranges. Each range is scanned with a window
over (key, range); a per-(key, range) summary - one row per range - then
carries the last value, the running maximum or the running total into the next
range.

The partitioned rows are written once, with their range number, and every
later step reads that copy. Range boundaries come from a sample, so computing
the partitioning twice can put one row in two different ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosemart.session import fresh_work_dir


def _written(df: DataFrame) -> DataFrame:
    """The rows with the number of the partition that holds each, stored once."""
    path = fresh_work_dir(df.sparkSession, "ranges")
    df.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ranges(df: DataFrame, keys: list[str], order: list[str], ranges: int | None) -> DataFrame:
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _written(df.repartitionByRange(n, *keys, *order))


def _attach(scanned: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Join each row to its range's carried value; NULL keys match NULL keys."""
    c = carry.select(*[F.col(k).alias(f"_c_{k}") for k in keys],
                     F.col("_range").alias("_c_range"), "_carry")
    cond = F.col("_range") == F.col("_c_range")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_c_{k}"))
    joined = scanned.join(c, cond, "left")
    return joined.drop(*[f"_c_{k}" for k in keys], "_c_range")


def _before(keys: list[str]) -> Window:
    """The earlier ranges of a key."""
    return (Window.partitionBy(*keys).orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1))


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str,
                   name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in ``order``."""
    ranged = _ranges(df, keys, order, ranges)
    inside = Window.partitionBy(*keys, "_range").orderBy(*order)
    scanned = (ranged.withColumn("_pos", F.row_number().over(inside))
               .withColumn("_before", F.lag(value).over(inside)))
    last = (ranged.groupBy(*keys, "_range")
            .agg(F.max_by(value, F.struct(*order)).alias("_last")))
    carry = last.select(*keys, "_range", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_range")).alias("_carry"))
    joined = _attach(scanned, carry, keys)
    return (joined.withColumn(name, F.when(F.col("_pos") == 1, F.col("_carry"))
                              .otherwise(F.col("_before")))
            .drop("_range", "_pos", "_before", "_carry"))


def max_before(df: DataFrame, keys: list[str], order: list[str], value: str,
               name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows of the same key."""
    ranged = _ranges(df, keys, order, ranges)
    inside = (Window.partitionBy(*keys, "_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = ranged.withColumn("_inside", F.max(value).over(inside))
    tops = ranged.groupBy(*keys, "_range").agg(F.max(value).alias("_top"))
    carry = tops.select(*keys, "_range", F.max("_top").over(_before(keys)).alias("_carry"))
    joined = _attach(scanned, carry, keys)
    return (joined.withColumn(name, F.greatest("_inside", "_carry"))
            .drop("_range", "_inside", "_carry"))


def total_before(df: DataFrame, keys: list[str], order: list[str], value: str,
                 name: str, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same key
    (0 for the first), e.g. a row's offset; a constant 1 numbers rows from 0.

    ``order`` must tell the rows of a key apart; rows it cannot tell apart are
    put in some order among themselves.
    """
    ranged = _ranges(df, keys, order, ranges)
    inside = (Window.partitionBy(*keys, "_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = ranged.withColumn("_inside", F.sum(value).over(inside))
    sums = ranged.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum"))
    carry = sums.select(*keys, "_range", F.sum("_sum").over(_before(keys)).alias("_carry"))
    zero = F.lit(0)
    return (_attach(scanned, carry, keys)
            .withColumn(name, F.coalesce("_inside", zero) + F.coalesce("_carry", zero))
            .drop("_range", "_inside", "_carry"))


def add_row_id(df: DataFrame, order: list[str] | None = None, name: str = "id") -> DataFrame:
    """Prepend ``name``: 1..N without gaps, in ``order`` (or the rows' current
    order across partitions, e.g. file order after a CSV scan).

    No global window: each partition numbers its own rows, a one-row-per-
    partition table of counts gives each partition its offset, and that
    small table is broadcast back. Fails if the column already exists.
    """
    if name in df.columns:
        raise ValueError(f"column {name} already exists")
    columns = df.columns
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = _written(df.withColumn("_seq", F.monotonically_increasing_id()))
    local = tagged.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_range").orderBy("_seq")))
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_range", (F.sum("_c").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_o"))
    # One row per partition: bounded by the partition count, so broadcast.
    numbered = local.join(F.broadcast(offsets), "_range")
    ident = (F.coalesce(F.col("_o"), F.lit(0)) + F.col("_n")).cast("long").alias(name)
    return numbered.select(ident, *columns)
