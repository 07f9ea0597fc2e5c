"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a few measures of its characters, words and repetition. Boosting
goes round the measures again and again; each turn fits a shallow tree on one of
them and adds it to that measure's lookup table. Then the pairs of measures that
explain most of what is left get small two-way tables in the same way. A score
is the sum of the tables' entries, looked up for whole batches at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from dosemart.llm.labels import SAMPLE, labelled
from dosemart.llm.textblocks import blocks, raw, shingles, tidy, words

MEASURES = ("log_words", "word_length", "upper", "digits", "sentence_marks", "other_marks", "shouts",
            "non_ascii", "line_breaks", "distinct_words", "repeats_previous", "distinct_triples", "wordless")
BINS, PAIR_BINS = 32, 8
ROUNDS, PAIRS, PAIR_ROUNDS = 150, 8, 60
RATE, SMOOTH = 0.1, 5.0

_B = np.arange(256)
_CLASSES = {
    "upper": (_B >= 65) & (_B <= 90), "digits": (_B >= 48) & (_B <= 57), "sentence_marks": np.isin(_B, list(b".,;:'\"()?-")),
    "other_marks": np.isin(_B, list(b"#$%&*+/<=>@[\\]^_`{|}~")), "shouts": _B == 33, "non_ascii": _B >= 128,
    "line_breaks": _B == 10,
}


def measure(column: pa.Array) -> np.ndarray:
    """A row of MEASURES for each text: shares of its bytes or words, 0 if it has none."""
    data, offsets = raw(column)
    w = words(column)
    share = lambda part, whole: part / np.maximum(whole, 1)
    per_text = lambda mask, first: np.diff(np.concatenate([[0], np.cumsum(mask)])[first])
    size, n = np.diff(offsets), np.diff(w.first)
    out = {name: share(per_text(table[data], offsets), size) for name, table in _CLASSES.items()}
    out["log_words"] = np.log1p(n)
    out["word_length"] = share(per_text(np.ones(len(data), bool), offsets), n)
    same = np.zeros(len(w.hash), bool)
    same[1:] = w.hash[1:] == w.hash[:-1]
    out["repeats_previous"] = share(per_text(same, w.first), n)
    letters = np.concatenate([[0], np.cumsum((w.data >= 97) & (w.data <= 122) | (w.data >= 128))])
    out["wordless"] = share(per_text(letters[w.end] == letters[w.start], w.first), n)
    distinct = lambda value, first: np.array([len(np.unique(value[a:b])) for a, b in zip(first[:-1], first[1:])], float)
    triples, first = shingles(w, 3)
    out["distinct_words"] = share(distinct(w.hash, w.first), n)
    out["distinct_triples"] = share(distinct(triples, first), np.diff(first))
    return np.column_stack([out[name] for name in MEASURES])


@dataclass
class Additive:
    """Lookup tables by measure and by pair of measures, and the score without any."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[_bin(x[:, k], self.edges[k])]
        for (i, j), table in self.pairs.items():
            total += table[_bin(x[:, i], self.pair_edges[i]), _bin(x[:, j], self.pair_edges[j])]
        return 1 / (1 + np.exp(-total))


def _bin(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.searchsorted(edges, values, side="right")


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _step(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """A tree over ordered bins with gradients g and weights h: its value in each bin."""
    value = np.full(len(g), g.sum() / (h.sum() + SMOOTH))
    if depth and len(g) > 1:
        gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = gl ** 2 / (hl + SMOOTH) + (g.sum() - gl) ** 2 / (h.sum() - hl + SMOOTH)
        cut = int(gain.argmax()) + 1
        value = np.concatenate([_step(g[:cut], h[:cut], depth - 1), _step(g[cut:], h[cut:], depth - 1)])
    return value


def _pair_step(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A tree over a grid: one cut across, then one along each part; the better way round."""
    best, most = np.zeros_like(g), -1.0
    for a, b, back in ((g, h, lambda t: t), (g.T, h.T, lambda t: t.T)):
        for cut in range(1, len(a)):
            low, high = (_step(a[s].sum(0), b[s].sum(0), 1) for s in (slice(cut), slice(cut, None)))
            value = np.vstack([np.tile(low, (cut, 1)), np.tile(high, (len(a) - cut, 1))])
            if (gain := float((value * a).sum())) > most:
                best, most = back(value), gain
    return best


def fit_tables(x: np.ndarray, y: np.ndarray) -> Additive:
    """Learn from measures ``x`` and labels ``y``; without both labels the model is constant."""
    rate = (y.sum() + 1) / (len(y) + 2)
    model = Additive(float(np.log(rate / (1 - rate))))
    if not 0 < y.sum() < len(y):
        return model
    model.edges = [_edges(x[:, k], BINS) for k in range(x.shape[1])]
    model.pair_edges = [_edges(x[:, k], PAIR_BINS) for k in range(x.shape[1])]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    bins = [_bin(x[:, k], e) for k, e in enumerate(model.edges)]
    coarse = [_bin(x[:, k], e) for k, e in enumerate(model.pair_edges)]
    total = np.full(len(y), model.base)

    def sums(at, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            step = RATE * _step(*sums(at, len(table)), depth=2)
            table += step
            total += step[at]

    def grid(i, j):
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        at = coarse[i] * shape[1] + coarse[j]
        return at, lambda: [s.reshape(shape) for s in sums(at, shape[0] * shape[1])]

    def gain(pair):
        g, h = grid(*pair)[1]()
        return float((_pair_step(g, h) * g).sum())

    chosen = sorted(combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:PAIRS]
    grids = {pair: grid(*pair) for pair in chosen}
    for _ in range(PAIR_ROUNDS):
        for pair, (at, now) in grids.items():
            step = RATE * _pair_step(*now())
            model.pairs[pair] = model.pairs.get(pair, 0) + step
            total += step.ravel()[at]
    return model


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Additive:
    """Learn from the texts of at most ``rows`` labelled documents (see ``labelled``):
    only their measures reach the driver, one row for each id."""
    def rows_of(batches):
        for batch in blocks(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(list(measure(batch.column("text"))), pa.list_(pa.float64())),
                                   batch.column("label")], ["doc_id", "x", "label"])

    sample = (labelled(docs, labels, rows).mapInArrow(tidy(rows_of), "doc_id long, x array<double>, label int")
              .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    x = np.array(sample["x"].to_pylist(), float).reshape(-1, len(MEASURES))
    return fit_tables(x, sample["label"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: Additive) -> DataFrame:
    """The rows of ``docs`` with ``score`` from 0 (bad) to 1 (good) for the whole text.

    Null, empty and blank texts have measures of 0 and are scored by them.
    Repeated rows get equal scores. Raises ValueError if there is a column ``score``.
    """
    if "score" in docs.columns:
        raise ValueError("column score already exists")

    def score(batches):
        for batch in blocks(batches, "text"):
            yield batch.append_column("score", pa.array(model.score(measure(batch.column("text")))))

    return docs.mapInArrow(tidy(score), StructType([*docs.schema.fields, StructField("score", DoubleType())]))
