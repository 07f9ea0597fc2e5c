"""Searching all vectors for those that suit a set of query vectors, shard by shard.

Equal vectors are searched as one, which keeps masses of copies out of the
indexes. A task gets one shard of vectors, builds an index over it and then passes
the queries by it in batches, so it never holds more than a shard and a batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosemart.llm.tables import stored

#: Distinct vectors of a shard at most, on average.
SHARD = 8192


def usable(rows: DataFrame, vector: Column) -> DataFrame:
    """``vec_id, vector`` of the rows whose vector has only finite numbers and the most
    frequent length; rows without an id take no part either."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = rows.select(F.col("vec_id").cast("long"), vector.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & finite)
    length = (known.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first())
    return known.filter(F.size("vector") == (length["d"] if length else 0))


def search(vectors: DataFrame, queries: DataFrame, k: int, build: Callable[[np.ndarray], Callable], dtype,
           score: str, nearest: bool) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best rows of ``vectors`` for each query.

    ``build`` makes an index of an array of vectors: a function from an array of
    queries to, for each of them, positions in the array and scores, with the k + 1 best
    vectors of the shard among them unless they cannot be among the k best of all.
    Ties go to smaller ids. The row with the query's own id is left out. Repeated rows
    count once; of a query id with several vectors, the smallest is asked for.
    """
    # Of equal vectors, only the k + 1 smallest ids can be among the k best of any query.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = stored(vectors.withColumn("place", place).filter(F.col("place") <= k + 1).groupBy("vector")
                      .agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "vectors")
    shards = max(1, -(-distinct.count() // SHARD))
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    rows = (distinct.select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                            F.lit(False).alias("query"), "ids", "vector")
            .union(asked.select(every, F.lit(True), F.array("vec_id"), "vector")))

    def run(batches):
        held, ids, find = [], [], None
        for batch in batches:
            column = batch.column("vector")
            matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype)
            own = batch.column("ids").to_pylist()
            asks = batch.column("query").to_numpy(zero_copy_only=False)
            held.append(matrix[~asks])
            ids += [x for x, ask in zip(own, asks) if not ask]
            if not asks.any():
                continue
            if find is None:  # the queries come last
                find = build(np.concatenate(held)) if ids else lambda q: [((), ())] * len(q)
                held = []
            out = []
            for (query,), (at, value) in zip([x for x, ask in zip(own, asks) if ask], find(matrix[asks])):
                found = [(v if nearest else -v, i) for p, v in zip(at, value) for i in ids[p] if i != query]
                out += [(query, i, v if nearest else -v) for v, i in sorted(found)[:k]]
            query, vec, value = zip(*out) if out else ((), (), ())
            yield pa.record_batch([pa.array(query, pa.int64()), pa.array(vec, pa.int64()),
                                   pa.array(value, pa.float64() if score == "double" else pa.int64())],
                                  ["query_id", "vec_id", "score"])

    found = (rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("query")
             .mapInArrow(run, f"query_id long, vec_id long, score {score}"))
    best = F.col("score").asc() if nearest else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
