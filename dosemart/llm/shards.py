"""Sharding by a k-d tree over document metadata, into shards of equal bytes.

The tree splits all documents at a weighted median along the dimension in
which they spread the most, then each half again, until every leaf is one
shard. Medians come from distributed histograms, refined around the median, so
the driver sees only bucket sums. The tree becomes one column expression, which
any scan of the documents can evaluate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosemart.llm.tables import join_checked, stored
from dosemart.operators import total_before

#: A leaf's histogram has 2 to this power of buckets.
BUCKET_BITS = 10
KEY_BITS = 62
#: A median may be off by this share of its leaf's bytes, or by one document.
TOLERANCE = 1e-4
#: Equal texts stay together up to this share of a shard's bytes.
WHOLE = 0.05

#: SQL of the weight that shards balance, and of a text's checksum.
SIZE = "bigint(coalesce(octet_length(text), 0) + 1)"
TEXT_CRC = "crc32(coalesce(text, ''))"
TEXT_KEY = "xxhash64(coalesce(text, ''))"
#: SQL of the metadata dimensions, as integers of 24 bits; null is 0.
DIMENSIONS = {
    "by_size": f"bigint(log2({SIZE}) * (1 << 18))",
    "by_source": "coalesce(crc32(source) >> 8, 0)",
    "by_lang": "coalesce(crc32(lang) >> 8, 0)",
}


@dataclass
class Leaf:
    shards: range
    rule: Column
    dimension: str = ""
    size: int = 0
    #: The cut lies among the keys from ``low``, 2 to the power of ``bits`` of them.
    low: int = 0
    bits: int = KEY_BITS
    below: int = 0  # bytes under ``low``


def _key(dimension: str) -> Column:
    """62 bits: the dimension, then the text, so that no cut parts its copies, then
    the row where a cut may do so."""
    return (F.shiftleft(F.col(dimension).cast("long"), 38) + F.shiftleft(F.shiftright("text_crc32", 6), 12)
            + F.col("tail"))


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``
    (doc_id, text, lang, source).

    size: the text's UTF-8 bytes plus 1, the weight that shards balance. shard: 0
    to ``shards`` - 1. slot: the row's place in its shard, from 0 without gaps.
    Rows with equal texts share a shard. Only where they weigh more than WHOLE of one may
    a cut run through them, or shards would differ by as much. Null texts weigh 1 and count as empty ones. Other columns are ignored.
    """
    rows = stored(docs.select("doc_id", *_metadata()), "metadata")
    rows = stored(_alike(rows, _copies(rows, shards)), "alike")
    placed = rows.select("doc_id", "size", "text_crc32", _tree(rows, shards).alias("shard"), F.lit(1).alias("one"))
    return total_before(placed, ["shard"], ["doc_id", "text_crc32", "size"], "one", "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def _metadata() -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in (
        {"size": SIZE, "text_crc32": TEXT_CRC, "text_key": TEXT_KEY} | DIMENSIONS).items()]


def _copies(rows: DataFrame, shards: int) -> DataFrame:
    """For each text that several rows have: one source and language for all of them, and
    whether a cut may part them."""
    share = WHOLE * (rows.agg(F.sum("size")).first()[0] or 0) / shards
    return stored(rows.groupBy("text_key").agg(
        F.count("*").alias("rows"), (F.sum("size") > share).alias("split"), F.min("by_source").alias("one_source"),
        F.min("by_lang").alias("one_lang")).filter("rows > 1").drop("rows"), "copies")


def _alike(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """``rows`` with the same metadata for equal texts."""
    return join_checked(rows, copies, "text_key", "left").withColumns({
        "by_source": F.coalesce("one_source", "by_source"), "by_lang": F.coalesce("one_lang", "by_lang"),
        "tail": F.when(F.col("split"), F.pmod(F.xxhash64("doc_id"), F.lit(4096))).otherwise(0),
    }).drop("text_key", "one_source", "one_lang", "split")


def _tree(rows: DataFrame, shards: int) -> Column:
    """The shard of a row, as an expression over the columns of ``rows``."""
    leaves, done = [Leaf(range(shards), F.lit(True))], []
    while leaves:
        done += [x for x in leaves if len(x.shards) == 1]
        leaves = [x for x in leaves if len(x.shards) > 1]
        if leaves:
            _widest(rows, leaves)
            leaves = [half for leaf, cut in zip(leaves, _medians(rows, leaves)) for half in _halves(leaf, cut)]
    return F.coalesce(*[F.when(x.rule, F.lit(x.shards.start)) for x in done])


def _halves(leaf: Leaf, cut: int) -> list[Leaf]:
    middle = leaf.shards.start + len(leaf.shards) // 2
    under = _key(leaf.dimension) < cut
    return [Leaf(range(leaf.shards.start, middle), leaf.rule & under),
            Leaf(range(middle, leaf.shards.stop), leaf.rule & ~under)]


def _of(leaves: list[Leaf]) -> Column:
    return F.coalesce(*[F.when(x.rule, F.lit(i)) for i, x in enumerate(leaves)])


def _widest(rows: DataFrame, leaves: list[Leaf]) -> None:
    """Choose each leaf's dimension: the one with the largest standard deviation."""
    found = {r["leaf"]: r for r in rows.groupBy(_of(leaves).alias("leaf")).agg(
        F.sum("size").alias("size"), *[F.stddev_pop(d).alias(d) for d in DIMENSIONS]).collect()}
    for i, leaf in enumerate(leaves):
        spread = found.get(i)
        leaf.size = spread["size"] if spread else 0
        leaf.dimension = max(DIMENSIONS, key=lambda d: spread[d] if spread else 0)


def _medians(rows: DataFrame, leaves: list[Leaf]) -> list[int]:
    """For each leaf, the key under which its first half's share of bytes lies."""
    goal = {id(x): x.size * (len(x.shards) // 2) / len(x.shards) for x in leaves}
    refined = [x for x in leaves if x.size]
    while refined:
        step = {id(x): max(0, x.bits - BUCKET_BITS) for x in refined}
        inside = lambda x: (_key(x.dimension) >= x.low) & (_key(x.dimension) < x.low + (1 << x.bits))
        bucket = F.coalesce(*[F.when(x.rule & inside(x), F.shiftright(_key(x.dimension) - x.low, step[id(x)]))
                              for x in refined])
        sums: dict[int, list[tuple[int, int]]] = {}
        for leaf, at, size in (rows.groupBy(_of(refined).alias("leaf"), bucket.alias("bucket"))
                               .agg(F.sum("size")).filter("leaf is not null and bucket is not null").collect()):
            sums.setdefault(leaf, []).append((at, size))
        again = []
        for i, x in enumerate(refined):
            first, x.bits = x.low, step[id(x)]
            for at, size in sorted(sums[i]):
                x.low = first + (at << x.bits)
                if x.below + size >= goal[id(x)]:
                    if x.bits and size > TOLERANCE * x.size:
                        again.append(x)
                    elif x.below + size - goal[id(x)] < goal[id(x)] - x.below:
                        x.low += 1 << x.bits  # the end of the bucket is nearer
                    break
                x.below += size
        refined = again
    return [x.low for x in leaves]


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write the rows of ``docs``, whole, as one folder of Parquet files for each shard."""
    rows = docs.select("doc_id", *_metadata(), F.struct(*docs.columns).alias("_row"))
    plain = stored(rows.drop("_row"), "metadata")
    copies = _copies(plain, shards)
    tree = _tree(stored(_alike(plain, copies), "alike"), shards)
    (_alike(rows, copies).select(tree.alias("_shard"), "_row").select("_shard", "_row.*")
     .write.partitionBy("_shard").parquet(path))
