"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosemart.session import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (long columns a and b) that links to another.

    Each round, every node joins the smallest of its neighbours and itself, and
    the links are redrawn between the nodes so joined. Nodes must be numbered at random,
    e.g. by ``xxhash64``, which gives different longs different numbers: then the
    rounds grow with the logarithm of the longest chain. All steps are hash aggregates
    and joins; a node with many links is aggregated before the shuffle, and its side
    of a join is split.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        joined = stored(both.groupBy("a").agg(F.min("b").alias("m"))
                        .select(F.col("a").alias("node"), F.least("a", "m").alias("next")), "joined")
        if roots is None:
            roots = joined.withColumnRenamed("next", "root")
        else:
            roots = stored(roots.join(joined, roots["root"] == joined["node"], "left")
                           .select(roots["node"], F.coalesce("next", "root").alias("root")), "roots")
        to_a = joined.toDF("a", "a2")
        to_b = joined.toDF("b", "b2")
        edges = stored(edges.join(to_a, "a").join(to_b, "b").filter("a2 <> b2")
                       .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                       .distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0) \
        if roots is None else roots
