"""Collocations: phrases whose words occur together much more often than apart.

Set-oriented mining, one phrase length after another. All word occurrences are stored
once as a relation sorted by piece of text and position. Occurrences of frequent phrases
are merge-joined with those of the word that follows, grouped and counted; groups that
are too rare go before the next length is built, as no frequent phrase contains them.

The relation is stored in blocks: a row holds the occurrences of a few MB of texts as a
sorted array, so that joining it with itself shifted by one position moves no rows
between tasks. Only counts are shuffled, and in full only those of phrases that a first,
rougher count did not find rare.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dosemart.llm.tables import join_checked, stored
from dosemart.llm.textblocks import BLANK, U64, blocks, mix, parts, planes, unplaned, words

#: Bits of the filter that says which phrases are frequent. It may let rare ones pass,
#: which are then counted in vain: beyond some ten million frequent phrases it prunes less.
FILTER_BITS = 1 << 26
#: Bits of a phrase's mark that rough counts tell apart. The first 12 name the part that a count is made
#: in, by one task; the others are sent.
SLOT_BITS = 36
_LOW_BITS = SLOT_BITS - 12
#: Marks that a task gathers before it sends them: the more, the smaller their differences.
_HELD = 1 << 22
#: Bytes of text in a block.
_BLOCK = 4 << 20

_BYTE = np.arange(256)
_BREAK = np.isin(_BYTE, list(b".,;:!?\n\x0b\x0c\r"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, most: int = 2000,
                 contained: int = 50) -> DataFrame:
    """The ``most`` strongest phrases of 2 to ``longest`` words in each language of ``docs`` (text, lang).

    Texts, A-Z in lower case, are cut into pieces at ``.,;:!?`` and line breaks, and
    those into words at spaces and tabs. A phrase counts if it occurs ``least`` times. It
    is as strong as its weakest cut in two: ``score`` is a million times the square of its
    own count ``a``, divided by those of the parts, ``l`` and ``r``, rounded down. A phrase of
    which a longer one takes up ``contained`` per cent of its occurrences is left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score; equal
    scores rank by a, then by phrase. A null lang is ``und``, a null text empty. Repeated
    rows count each. Other columns are ignored. Words are told apart by 64-bit hashes.
    """
    relation = stored(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _occurrences, "lang string, n long, ids array<long>, texts array<string>, counts array<long>, at binary"),
        "occurrences", compression="zstd")
    counted = (relation.select("lang", F.explode(F.arrays_zip("ids", "counts")).alias("w"))
               .groupBy("lang", "w.ids").agg(F.sum("w.counts").alias("f")))
    frequent = [stored(counted.filter(F.col("f") >= least).select(F.array("ids").alias("words"), "f", "lang"),
                       "words")]
    for length in range(2, longest + 1):
        keys = [f"w{k}" for k in range(length)]
        slots = _filter(_marks(frequent[-1], length - 1))
        likely = _likely(relation, length, slots, least)
        groups = _extended(relation, keys, slots, likely).groupBy(*keys).agg(F.sum("f").alias("f"))
        frequent.append(stored(groups.filter(F.col("f") >= least).select(
            F.array(*keys).alias("words"), "f", F.lit(None).cast("string").alias("lang")), "phrases"))
    scored = _without_parts(_scored(frequent), frequent, contained)
    totals = relation.groupBy("lang").agg(F.sum("n").alias("n"))
    return _ranked(scored, relation, most).join(F.broadcast(totals), "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _occurrences(batches):
    """For each block and language: its words, and all their occurrences in order. ``at``
    holds 1 + a place in ``ids`` for each occurrence, and 0 between pieces, as ``planes``."""
    for block in blocks(batches, "text", _BLOCK):
        langs = block.column("lang")
        for lang in langs.unique().to_pylist():
            found = words(block.filter(pc.equal(langs, lang)).column("text"), blank=BLANK | _BREAK)
            if not len(found.hash):
                continue
            salt = U64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()))
            ids, first, which, counts = np.unique(mix(found.hash + salt), return_index=True, return_inverse=True,
                                                  return_counts=True)
            often = np.argsort(-counts, kind="stable")  # small numbers for frequent words compress well
            rank = np.empty(len(ids), np.int32)
            rank[often] = np.arange(len(ids), dtype=np.int32)
            breaks = np.concatenate([[0], np.cumsum(_BREAK[found.data])])
            piece = breaks[found.start] + np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
            ends = np.flatnonzero(np.diff(piece)) + 1
            at = np.insert(rank[which], ends, -1)
            yield pa.record_batch([
                pa.array([lang]), pa.array([len(which)], pa.int64()), _list(ids[often].view(np.int64)),
                pa.ListArray.from_arrays([0, len(ids)], _texts(found, first[often])),
                _list(counts[often].astype(np.int64)), pa.array([planes(at + np.int32(1))], pa.binary())], ["lang", "n", "ids", "texts", "counts", "at"])


def _list(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _texts(found, which: np.ndarray) -> pa.Array:
    """The words ``which`` as strings, copied together."""
    start, size = found.start[which], found.end[which] - found.start[which]
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = found.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
    return pa.StringArray.from_buffers(len(which), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _filter(marks: DataFrame) -> np.ndarray:
    """One bit for each slot that a phrase of ``marks`` (mark) falls into: at most FILTER_BITS."""
    bit = F.col("mark").bitwiseAND(FILTER_BITS - 1)
    rows = (marks.select(F.shiftright(bit, 5).cast("int").alias("slot"),
                         F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(31).cast("int"))
                         .alias("bits"))
            .groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow())
    slots = np.zeros(FILTER_BITS >> 5, np.uint32)
    slots[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().astype(np.uint32)
    return slots


def _passes(slots: np.ndarray, mark: np.ndarray) -> np.ndarray:
    bit = mark & U64(FILTER_BITS - 1)
    return (slots[bit >> U64(5)] >> (bit & U64(31)).astype(np.uint32)) & 1 == 1


def _marks(frequent: DataFrame, length: int) -> DataFrame:
    """``mark`` of each phrase: one number made of the hashes of its words."""
    mark = F.col("words")[0]
    for k in range(1, length):
        mark = F.shiftleft(mark, 1).bitwiseXOR(F.col("words")[k])
    return frequent.select(mark.alias("mark"))


def _joined(batches, length: int, slots: np.ndarray):
    """``ids, at, begins, mark`` for each block: where phrases of ``length`` words begin, and their marks. Both
    the phrase without its last word and that without its first pass the filter ``slots``."""
    for batch in batches:
        for ids, at in zip(batch.column("ids"), batch.column("at")):
            ids, at = ids.values.to_numpy().view(U64), unplaned(np.frombuffer(at.as_buffer(), np.uint8), np.int32) - 1
            size = max(0, len(at) - length + 2)
            mark, inside = np.zeros(size, U64), np.ones(size, bool)
            for k in range(length - 1):
                word = at[k:k + size]
                inside &= word >= 0
                mark = (mark << U64(1)) ^ ids[word]
            inside &= _passes(slots, mark)
            begins = np.flatnonzero(inside[:-1] & inside[1:])
            yield ids, at, begins, (mark[begins] << U64(1)) ^ ids[at[begins + length - 1]]


def _likely(relation: DataFrame, length: int, slots: np.ndarray, least: int) -> np.ndarray:
    """A filter that passes every phrase of ``length`` words that occurs ``least`` times, and few others.

    Most phrases are rare, so their full counts would be most of what is shuffled. Only SLOT_BITS
    of each mark are, sorted, as differences, and repeated as often as the phrase occurs in
    some blocks of a task, ``least`` times at most.
    """
    known = relation.sparkSession.sparkContext.broadcast(slots)

    def pack(batches):
        held, size = [], 0
        for _, _, _, mark in _joined(batches, length, known.value):
            held.append(mark & U64((1 << SLOT_BITS) - 1))
            size += len(mark)
            if size >= _HELD:
                yield _packed(held, least)
                held, size = [], 0
        if size:
            yield _packed(held, least)

    def count(batches):
        for part, rows in parts(batches, "marks"):
            low, number = np.unique(np.concatenate([np.cumsum(unplaned(x, np.uint32)) for x in rows]), return_counts=True)
            yield pa.record_batch([pa.array((part << _LOW_BITS) + low[number >= least].astype(np.int64))], ["mark"])

    packed = relation.select("ids", "at").mapInArrow(pack, "part int, marks binary")
    # All marks of a part are in one task by now, so that counting them moves nothing.
    return _filter(packed.repartition("part").sortWithinPartitions("part").mapInArrow(count, "mark long"))


def _packed(held: list[np.ndarray], least: int) -> pa.RecordBatch:
    """``part, marks``: the marks with equal first bits, each up to ``least`` times, as differences."""
    mark, number = np.unique(np.concatenate(held), return_counts=True)
    mark = np.repeat(mark, np.minimum(number, least))
    part, first = np.unique((mark >> U64(_LOW_BITS)).astype(np.int32), return_index=True)
    low = (mark & U64((1 << _LOW_BITS) - 1)).astype(np.uint32)
    marks = [planes(np.diff(x, prepend=np.uint32(0))) for x in np.split(low, first[1:])]
    return pa.record_batch([pa.array(part), pa.array(marks, pa.binary())], ["part", "marks"])


def _extended(relation: DataFrame, keys: list[str], slots: np.ndarray, likely: np.ndarray) -> DataFrame:
    """``*keys, f``: phrases of as many words as ``keys`` that pass the filter ``likely``, with their
    counts in each block."""
    known = relation.sparkSession.sparkContext.broadcast((slots, likely))
    length = len(keys)

    def join(batches):
        for ids, at, begins, mark in _joined(batches, length, known.value[0]):
            begins = begins[_passes(known.value[1], mark)]
            # Equal phrases have equal tuples of places in ``ids``.
            tuples = at[begins].astype(np.int64)
            for k in range(1, length):
                tuples = np.unique(tuples, return_inverse=True)[1] if k > 1 else tuples
                tuples = tuples * len(ids) + at[begins + k]
            _, one, number = np.unique(tuples, return_index=True, return_counts=True)
            columns = [pa.array(ids[at[begins[one] + k]].view(np.int64)) for k in range(length)]
            yield pa.record_batch([*columns, pa.array(number.astype(np.int64))], [*keys, "f"])

    return relation.select("ids", "at").mapInArrow(join, ", ".join(f"{k} long" for k in [*keys, "f"]))


def _scored(frequent: list[DataFrame]) -> DataFrame:
    """``words, lang, a, score, l, r`` for each frequent phrase of several words, by its weakest cut.

    A phrase stays one row while the counts of its parts are joined, each from the table
    of its own length, so that few rows move and short tables are broadcast."""
    exact = lambda c: F.col(c).cast("decimal(15,0)")
    scored = None
    for length, phrases in enumerate(frequent[1:], 2):
        found, cuts = phrases.select("words", F.col("f").alias("a")), []
        for k in range(1, length):
            for name, first, size in ((f"l{k}", 1, k), (f"r{k}", k + 1, length - k)):
                known = frequent[size - 1].select(F.col("words").alias("part"), F.col("f").alias(name),
                                                  *["lang"] * (name == "l1"))
                found = join_checked(found.withColumn("part", F.slice("words", first, size)), known, "part",
                                     "inner").drop("part")
            found = found.withColumns({"_aa": exact("a") * exact("a") * F.lit(1_000_000),
                                       "_lr": exact(f"l{k}") * exact(f"r{k}")}).withColumn(
                                           f"score{k}", F.expr("_aa div _lr")).drop("_aa", "_lr")
            cuts.append(F.struct(F.col(f"score{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"),
                                 F.col(f"r{k}").alias("r")))
        found = found.select("words", "lang", "a", F.array_min(F.array(*cuts)).alias("cut")).select(
            "words", "lang", "a", "cut.score", "cut.l", "cut.r")
        scored = found if scored is None else scored.union(found)
    return scored


def _without_parts(scored: DataFrame, frequent: list[DataFrame], contained: int) -> DataFrame:
    """``scored`` without phrases that mostly occur inside a longer one."""
    parts = None
    for length, phrases in enumerate(frequent[2:], 3):
        inside = F.array(*[F.slice("words", first, size) for size in range(2, length)
                           for first in range(1, length - size + 2)])
        found = phrases.select(F.explode(inside).alias("words"), "f")
        parts = found if parts is None else parts.union(found)
    if parts is None:
        return scored
    longer = stored(parts.groupBy("words").agg(F.max("f").alias("longer")), "parts")
    return (join_checked(scored, longer, "words", "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < contained * F.col("a"))).drop("longer"))


def _ranked(scored: DataFrame, relation: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language, spelled out."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Only phrases that tie with the last one need their texts as well: few tasks see few rows.
    top = stored(scored.withColumn("_at", F.rank().over(best)).filter(F.col("_at") <= most).drop("_at"), "top")
    ids = stored(top.select(F.explode("words").alias("id")).distinct(), "ids")
    spelled = (join_checked(relation.select(F.explode(F.arrays_zip("ids", "texts")).alias("w"))
                            .select(F.col("w.ids").alias("id"), F.col("w.texts").alias("text")), ids, "id", "left_semi")
               .groupBy("id").agg(F.min("text").alias("text")))
    parts = top.select("words", F.posexplode("words").alias("place", "id")).join(spelled, "id")
    phrases = parts.groupBy("words").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("place", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    rank = F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return top.join(phrases, "words").withColumn("rank", rank).filter(F.col("rank") <= most)
