"""Exact search for the highest inner products, with a ball tree for each shard.

A ball around a part of the vectors bounds the inner product of a query with any of
them. Each query visits the balls in the order of their bounds and stops when none can
beat the kth score it has. That score does not start from nothing: all shards know the
longest vectors of the whole table, and what a query reaches with those holds everywhere.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosemart.llm.vectors import search, usable

#: Vectors in a leaf, and the longest vectors that all shards know.
LEAF, KNOWN = 64, 1024


class BallTree:
    """Vectors in the order of the leaves; a node is a range of them, a centre and a radius."""

    def __init__(self, x: np.ndarray):
        self.order = np.arange(len(x))
        self.ranges: list[tuple[int, int]] = []
        self.children: list[tuple[int, int] | None] = []
        centres, radii, stack = [], [], [(0, len(x), -1, 0)]
        while stack:
            a, b, parent, side = stack.pop()
            node, part = len(self.ranges), x[self.order[a:b]].astype(float)
            if parent >= 0:
                left, right = self.children[parent]
                self.children[parent] = (node, right) if side == 0 else (left, node)
            centre = part.mean(0)
            away = np.sqrt(((part - centre) ** 2).sum(1))
            self.ranges.append((a, b))
            centres.append(centre)
            radii.append(away.max())
            self.children.append(None)
            if b - a > LEAF and away.max() > 0:
                one = part[away.argmax()]
                other = part[((part - one) ** 2).sum(1).argmax()]
                self.order[a:b] = self.order[a:b][np.argsort(part @ (other - one), kind="stable")]
                self.children[node] = (-1, -1)
                stack += [(a, (a + b) // 2, node, 0), ((a + b) // 2, b, node, 1)]
        self.x, self.centres, self.radii = x[self.order], np.array(centres), np.array(radii)

    def find(self, query: np.ndarray, k: int, reached: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of all vectors that can be among the k best, given that
        k vectors are known to score ``reached`` or more."""
        size = np.sqrt((query.astype(float) ** 2).sum())
        bounds = self.centres @ query + size * self.radii
        bounds += 1e-9 * (np.abs(bounds) + size * self.radii) + 1e-6  # never under the true bound
        least = -np.inf if reached is None else reached
        queue, at, value = [(-bounds[0], 0)], np.zeros(0, int), np.zeros(0, np.int64)
        while queue:
            bound, node = heapq.heappop(queue)
            if -bound < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            a, b = self.ranges[node]
            scores = (self.x[a:b] @ query).astype(np.int64)
            good = np.flatnonzero(scores >= least)
            at, value = np.concatenate([at, self.order[a + good]]), np.concatenate([value, scores[good]])
            if len(value) >= k:
                least = max(least, np.partition(value, -k)[-k])
                at, value = at[value >= least], value[value >= least]
        return at, value


def highest_products(rows: DataFrame, asked: Column, k: int = 20, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k rows with the highest inner product for
    each row where ``asked``.

    ``rows``: vec_id and embedding, each component x taken as floor(scale * x). Highest
    first, ties to smaller ids; a query's own row is no candidate. Fewer rows than k give
    all of them. Vectors that are null or hold null or non-finite components take no part,
    nor do those of an unusual length. Repeated rows count once. Other columns are ignored.
    Sums of products have to fit 64 bits.
    """
    # Rounding would turn what is not finite into numbers; null excludes the vector.
    whole = F.transform("embedding", lambda x: F.when(
        F.abs(x.cast("double")) < float("inf"), F.floor(scale * x.cast("double")).cast("double")))
    good = usable(rows, whole).withColumn("vector", F.col("vector").cast("array<long>"))
    length = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)
    longest = [r["vector"] for r in good.select("vector", length.alias("length")).distinct()
               .orderBy(F.desc("length"), "vector").limit(KNOWN).collect()]
    known = np.array(longest, np.int64)
    # Floating-point products are faster, and exact up to 2 to the power of 53.
    exact = not longest or float((known[0].astype(float) ** 2).sum()) < 2.0 ** 53
    known = known.astype(np.float64 if exact else np.int64)

    def build(x: np.ndarray):
        tree = BallTree(x)

        def find(queries: np.ndarray):
            # One of the best may be the query's own row, so k + 1 have to reach a score.
            reached = (np.partition(queries @ known.T, -k - 1, axis=1)[:, -k - 1] if len(known) > k
                       else [None] * len(queries))
            return [tree.find(q, k + 1, r) for q, r in zip(queries, reached)]

        return find

    return search(good, good.filter(asked), k, build, known.dtype, "long", nearest=False)
