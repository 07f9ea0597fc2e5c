"""Mixing text sources to target weights over the course of a training run.

Each source has a weight that changes linearly from the start of training to
its end. The integral of that schedule is the source's weight in the whole
mix; its shape says when its documents come. A document's position is found by
inverting the source's cumulative demand for words, and sorting all documents
by position gives the training order. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosemart.llm.tables import join_checked, stored
from dosemart.operators import total_before

#: Weight at the start and at the end of training, dealt to the sources in turn;
#: the integrals are 5, 2 and 1. The first kind leads early, the third late.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
WORD = r"[^\x20\x09-\x0D]+"


def curriculum(docs: DataFrame, schedules=SCHEDULES, share: float = 1.5, most: int = 2) -> DataFrame:
    """Which words of each row of ``docs`` (doc_id, text, source) the mix takes, and when.

    Returns, in training order: doc_id, size (words of the text), source_size,
    target (the source's words in the mix), taken (this row's), positions (from 0
    to 1, one for each time the row is taken), turn (a hash of the row), ordered by the
    first position.

    The mix has ``share`` times the words of all documents. Sources, in code point
    order with null last, get ``schedules`` in turn and share the mix by their
    integrals, but none gives more than ``most`` times its words; the excess goes
    to the others by weight. Within a source the order is a hash of the row, so
    reruns agree. A row is taken once before any is taken again; the last one may
    be taken in part.

    Null, empty and blank texts have size 0 and are never taken: their positions
    are empty, and they sort first. Repeated rows count each. Other columns are ignored.
    """
    sized = stored(docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("turn")), "sized")
    targets = _targets(sized, schedules, share, most)
    placed = total_before(sized, ["source"], ["turn", "size"], "size", "before")
    # One row for each source, many for a hot one: the join splits or broadcasts.
    rows = placed.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    goal = F.round("target").cast("long")
    begins = [F.col("before") + k * F.col("source_size") for k in range(most)]
    parts = [F.greatest(F.lit(0), F.least("size", goal - b)) for b in begins]
    positions = F.array_compact(F.array(*[
        F.when(part > 0, _time(begin / goal, F.col("tilt"))) for begin, part in zip(begins, parts)]))
    return (rows.select("doc_id", "size", "source_size", "target", sum(parts[1:], parts[0]).alias("taken"),
                        positions.alias("positions"), "turn")
            .orderBy(F.get("positions", F.lit(0)), "doc_id"))


def training_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: whole rows by their position, each as often as it
    is taken (see ``curriculum``, which has the options). Rows that are not taken go.

    The column ``position`` (from 0 to 1) keeps the order where that of the rows is lost,
    as in tables of several files. Raises ValueError if ``docs`` has one already."""
    if "position" in docs.columns:
        raise ValueError("column position already exists")
    keyed = docs.withColumn("_turn", F.xxhash64("doc_id", "text"))
    order = stored(curriculum(docs, **options).select("turn", F.explode("positions").alias("position")), "order")
    # Equal rows take equal turns: one of them stands for all, as often as they are taken.
    turns = keyed.select("_turn")
    if turns.count() > turns.distinct().count():
        keyed = keyed.dropDuplicates(["_turn"])
    return (join_checked(keyed, order.withColumnRenamed("turn", "_turn"), "_turn", "inner")
            .orderBy("position", "_turn").select(*docs.columns, "position"))


def _time(demand: Column, tilt: Column) -> Column:
    """When the share ``demand`` of a source's words is used up, if its weight is
    ``1 - tilt`` at time 0 and ``1 + tilt`` at time 1: the inverse of
    ``t + tilt * (t * t - t)``, in a form that needs no case for tilt 0."""
    start = 1 - tilt
    return F.when(demand <= 0, 0.0).otherwise(
        2 * demand / (start + F.sqrt(start * start + 4 * tilt * demand)))


def _targets(sized: DataFrame, schedules, share: float, most: int) -> DataFrame:
    """``source, source_size, target, tilt``, a row for each source."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = total_before(sources.withColumns({"last": F.col("source").isNull(), "one": F.lit(1)}),
                          [], ["last", "source"], "one", "rank")
    pick = lambda values: F.get(F.array(*map(F.lit, values)), (F.col("rank") % len(schedules)).cast("int"))
    weighed = stored(ranked.select(
        "source", "source_size", pick([(a + b) / 2 for a, b in schedules]).alias("weight"),
        pick([(b - a) / (a + b) for a, b in schedules]).alias("tilt"),
        (most * F.col("source_size")).alias("cap")), "sources")
    total = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    # Words for each unit of weight: it rises until no more sources reach their cap.
    level, full = 0.0, F.col("cap") <= 0
    while True:
        capped, weight = weighed.agg(F.sum(F.when(full, F.col("cap")).otherwise(0)),
                                     F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or (rises := (total - capped) / weight) <= level:
            break
        level, full = rises, F.col("cap") <= rises * F.col("weight")
    return weighed.select("source", "source_size", "tilt",
                          F.least(F.col("cap").cast("double"), level * F.col("weight")).alias("target"))
