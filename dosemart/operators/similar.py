"""Joining short texts that differ by a few typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(text: Column, edits: int) -> Column:
    """The text and all that is left of it without up to ``edits`` of its characters."""
    without = lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                                    lambda i: F.concat(F.left(t, i - 1), F.substr(t, i + 1)))
    found = F.array(text)
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without))))
    return found


def similar_texts(left: DataFrame, right: DataFrame, edits: int) -> DataFrame:
    """``text, similar, edits``: each text of ``left`` beside those of ``right`` at most ``edits``
    insertions, deletions or replacements of a character away.

    Both sides have one column; NULLs match nothing and repeated texts count once. Two such
    texts become equal if each loses at most ``edits`` characters, so they meet in an equi-join on
    what is left of them, and only those that meet are compared. A text of n characters
    has about n ** edits / edits! such remains: this is for names and codes, not for prose.
    Texts too long to resemble any on the other side are set aside first.
    """
    sides = [side.toDF("text").dropna().distinct() for side in (left, right)]
    longest = [side.agg(F.max(F.length("text"))).first()[0] or 0 for side in sides]
    remains = [side.where(F.length("text") <= min(longest) + edits)
               .select("text", F.explode(F.transform(_shortened(F.col("text"), edits), lambda t: F.xxhash64(t))).alias("rest"))
               for side in sides]
    met = remains[0].join(remains[1].withColumnRenamed("text", "similar"), "rest")
    return (met.withColumn("edits", F.levenshtein("text", "similar", edits)).where("edits >= 0")
            .select("text", "similar", "edits").distinct())
