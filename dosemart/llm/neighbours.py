"""Approximate nearest neighbours by robust-pruned graphs, one for each shard.

Every vector has edges to a few others. Greedy searches through the graph so far
propose them; pruning keeps an edge only if no kept one leads clearly closer to its
end, which leaves near neighbours and some long jumps. A query follows the edges from
the middle with a beam of the best vectors seen. Searches run for many queries at
once, as array operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosemart.llm.vectors import search, usable

#: Edges kept by pruning, and the slots that fill up before a vector is pruned again.
DEGREE, SLOTS = 32, 64
#: Vectors in the beam while building and while searching, and those followed at a time.
BUILD_BEAM, BEAM, STRIDE = 64, 128, 4
#: An edge goes if a kept one is nearer to its end by this factor: strict, then relaxed.
RELAXED = (1.0, 1.2)
_BATCH = 256


class Graph:
    def __init__(self, x: np.ndarray, seed: int = 0):
        self.exact, n = x, len(x)
        self.x = x.astype(np.float32)
        self.norm = (self.x ** 2).sum(1)
        middle = self.x.mean(0)
        self.entry = int(((self.x - middle) ** 2).sum(1).argmin())
        rng = np.random.default_rng(seed)
        self.edges = np.full((n, SLOTS), -1, np.int32)
        if n <= 1:
            return
        self.edges[:, :DEGREE] = rng.integers(0, n, (n, DEGREE))
        for factor in RELAXED:
            order = rng.permutation(n)
            for a in range(0, n, _BATCH):
                self._connect(order[a:a + _BATCH], factor)

    def _distances(self, q: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Squared distances of each query to its row of positions, less the query's norm."""
        return self.norm[at] - 2 * np.matmul(self.x[at], q[:, :, None])[:, :, 0]

    def beam(self, q: np.ndarray, width: int) -> np.ndarray:
        """For each query, positions of the best vectors found, nearest first, -1 if fewer."""
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), len(self.x) + 1), bool)  # the last column stands for -1
        seen[:, [self.entry, -1]] = True
        best = np.full((len(q), width), -1, np.int32)
        best[:, 0] = self.entry
        value = np.full((len(q), width), np.inf, np.float32)
        value[:, 0] = self._distances(q, best[:, :1])[:, 0]
        done = best < 0
        while not done.all():
            pick = np.argsort(done, axis=1, kind="stable")[:, :STRIDE]
            follow = np.where(done[rows, pick], -1, best[rows, pick])
            done[rows, pick] = True
            near = np.where(follow[:, :, None] < 0, -1, self.edges[follow]).reshape(len(q), -1)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near = np.where(seen[rows, near], -1, near)
            seen[rows, near] = True
            used = (near >= 0).any(0)
            near = near[:, used]
            far = np.where(near < 0, np.inf, self._distances(q, near)).astype(np.float32)
            every = np.concatenate([value, far], 1)
            keep = np.argsort(every, axis=1, kind="stable")[:, :width]
            value = every[rows, keep]
            best = np.concatenate([best, near], 1)[rows, keep]
            done = np.concatenate([done, near < 0], 1)[rows, keep]
        return best

    def _prune(self, at: np.ndarray, near: np.ndarray, factor: float) -> np.ndarray:
        """For each of ``at``, up to DEGREE diverse ones of its candidates, padded with -1."""
        rows = np.arange(len(at))
        far = np.where((near < 0) | (near == at[:, None]), np.inf,
                       self._distances(self.x[at], near) + self.norm[at][:, None])
        order = np.argsort(far, axis=1, kind="stable")
        near, far = near[rows[:, None], order], far[rows[:, None], order]
        points = self.x[near]
        between = (self.norm[near][:, :, None] + self.norm[near][:, None]
                   - 2 * np.matmul(points, points.transpose(0, 2, 1)))
        alive, kept = np.isfinite(far), np.full((len(at), DEGREE), -1, np.int32)
        for k in range(DEGREE):
            first = alive.argmax(1)
            some = alive[rows, first]
            if not some.any():
                break
            kept[some, k] = near[rows, first][some]
            alive &= factor ** 2 * between[rows, first] > far
            alive[rows, first] = False
        return kept

    def _connect(self, at: np.ndarray, factor: float) -> None:
        found = self.beam(self.x[at], BUILD_BEAM)
        kept = self._prune(at, np.concatenate([found, self.edges[at]], 1), factor)
        self.edges[at] = -1
        self.edges[at, :DEGREE] = kept
        # Each new edge also leads back.
        source, target = np.repeat(at, DEGREE), kept.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        free = (self.edges[ends] >= 0).sum(1)
        slot = np.arange(len(target)) - np.repeat(first, count)
        full = free + count > SLOTS
        fits = ~np.repeat(full, count)
        self.edges[target[fits], (slot + np.repeat(free, count))[fits]] = source[fits]
        for a in range(0, int(full.sum()), _BATCH):
            some = np.flatnonzero(full)[a:a + _BATCH]
            extra = np.full((len(some), int(count[some].max())), -1, np.int32)
            for i, e in enumerate(some):
                extra[i, :count[e]] = source[first[e]:first[e] + count[e]]
            pruned = self._prune(ends[some], np.concatenate([self.edges[ends[some]], extra], 1), factor)
            self.edges[ends[some]] = -1
            self.edges[ends[some], :DEGREE] = pruned

    def find(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Positions and exact distances of the k nearest vectors found for each query."""
        out = []
        for a in range(0, len(queries), _BATCH):
            part = queries[a:a + _BATCH]
            for q, at in zip(part, self.beam(part.astype(np.float32), BEAM)):
                at = at[at >= 0]
                distance = np.sqrt(((self.exact[at] - q) ** 2).sum(1))
                best = np.argsort(distance, kind="stable")
                best = best[distance[best] <= distance[best[min(k, len(best)) - 1]]]  # with all ties
                out.append((at[best], distance[best]))
        return out


def nearest(rows: DataFrame, asked: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest rows found for each row where ``asked``.

    ``rows``: vec_id and embedding. score: the Euclidean distance in double precision.
    Nearest first, ties to smaller ids; a query's own row is no candidate. Fewer rows
    than k give all of them. Vectors that are null, all zero or hold null or non-finite
    components take no part, nor do those of an unusual length. Repeated rows count once.
    Other columns are ignored.
    """
    good = usable(rows, F.col("embedding").cast("array<double>")).filter(F.exists("vector", lambda x: x != 0))
    return search(good, good.filter(asked), k, lambda x: lambda q, graph=Graph(x): graph.find(q, k + 1),
                  np.float64, "double", nearest=True)
