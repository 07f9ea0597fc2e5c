"""Near-duplicate documents: an exact Jaccard join of word n-gram sets.

Two documents link when ``intersection / union`` of their distinct n-grams
reaches a threshold. The join never compares all pairs:

1. Documents with equal sets form one class, and only classes are compared.
2. Each class lists its n-grams rare-first. Of two sets similar enough, the
   first few (the prefix) must share an n-gram, so only classes that meet in a
   prefix n-gram are candidates. Few n-grams of a prefix occur in another one: they are
   sent packed, a few bytes each, and a class stays in the group of an n-gram only if
   sizes and positions allow it a link there.
3. Candidates must pass three bounds: on their sizes, on what their positions
   in the prefixes leave to share, and on their remaining n-grams, whose parity
   per hash bucket gives a least number of differences. A coarse parity is tested
   first; pairs of long documents then need a finer one, in proportion to their length.
4. What is left is verified once per pair, on the whole sets.

A prefix n-gram shared by very many classes would make a number of pairs that
grows with the square. So each class is first compared with two members of each
such group, the first and the last. Where that leaves a group in
several components, its classes are compared with HUBS more, drawn at random, and
afterwards only pairs that are still not connected are. No candidate is dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosemart.llm.tables import join_checked, stored
from dosemart.llm.textblocks import U64, blocks, mix, parts, planes, shingles, tidy, unplaned, words
from dosemart.operators import components

#: N-grams whose frequency the rare-first order knows; the others count as
#: equally rare. It changes only how many candidates there are, not the result.
FREQUENT = 500_000
#: Members of a group in several components with which all its others are compared, before those
#: that are still apart are compared with each other.
HUBS = 6
#: 64-bit words of the coarse parity sketch.
_PARITY = 8
#: Parts that prefix n-grams are grouped in, each by one task.
PARTS = 2048
#: Members up to which a group is searched for those without a possible partner.
_SEARCHED = 64


def linked_components(docs: DataFrame, width: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (doc_id, text).

    ``width``: words of an n-gram; ``share``: the least similarity, as a fraction.
    Words are split at ASCII blanks, A-Z in lower case. n_shingles: the size of
    the set. component_id: the smallest doc_id that links reach, itself included.

    A text shorter than an n-gram is one n-gram as a whole. Null and blank texts
    have an empty set and link with nothing. Repeated rows stay, each with the
    same result; a null doc_id takes part but is no component_id unless its whole
    component has none. Other columns are ignored. Sets are told apart by 64-bit hashes.
    """
    return _components(docs, width, share).select("doc_id", "n_shingles", "component_id")


def _components(docs: DataFrame, width: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``linked_components`` with the hash ``key`` of each text and the ``root`` of its component."""
    sets = stored(_sketches(docs, width, share, _frequent(docs, width)), "sketches")
    roots = components(_link(docs, sets, width, share))
    classes = (sets.filter("n > 0").groupBy("sid").agg(F.min("doc_id").alias("least"))
               .join(roots.toDF("sid", "root"), "sid", "left")
               .select("sid", "least", F.coalesce("root", "sid").alias("root")))
    named = (classes.groupBy("root").agg(F.min("least").alias("component_id")))
    names = classes.join(named, "root").select("sid", "component_id", "root")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (sets.select("doc_id", "key", "n", F.when(F.col("n") > 0, F.col("sid")).alias("sid"))
            .join(names, "sid", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), own.alias("component_id"), "key", "root"))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each component (see ``linked_components``, which has
    the options): the one with the smallest doc_id. Different texts that share an id are
    judged each by itself, and of rows with equal id and text one stays. Rows without an
    id cannot be told apart and stay."""
    found = stored(_components(docs, **options).select("doc_id", "component_id", "key", "root"), "found")
    ids = found.filter("doc_id is not null").select("doc_id")
    if ids.count() == ids.distinct().count():
        copies = found.filter("doc_id <> component_id").select("doc_id")
        return join_checked(docs, stored(copies, "copies"), "doc_id", "left_anti")
    own = F.struct("doc_id", "key")
    first = found.filter("doc_id is not null and root is not null").groupBy("root").agg(F.min(own).alias("first"))
    copies = (found.filter("doc_id is not null").join(first, "root").filter(own != F.col("first"))
              .select("doc_id", "key").distinct())
    kept = docs.join(copies, (docs["doc_id"] == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["key"]),
                     "left_anti")
    return (kept.filter("doc_id is not null").dropDuplicates(["doc_id", "text"])
            .unionByName(kept.filter("doc_id is null")))


def _frequent(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams and their counts, sorted by n-gram: at most
    FREQUENT rows of 16 bytes. Counts miss n-grams seen once in a stretch of text."""
    def count(batches):
        for batch in blocks(batches, "text", 8 << 20):
            value, number = np.unique(
                np.concatenate([shingles(words(b.column("text")), width)[0]
                                for b in blocks([batch], "text")]), return_counts=True)
            often = number > 2
            yield pa.record_batch([pa.array(value[often].view(np.int64)),
                                   pa.array(number[often].astype(np.int64))], ["gram", "count"])

    top = (docs.select("text").mapInArrow(tidy(count), "gram long, count long")
           .groupBy("gram").agg(F.sum("count").alias("count"))
           .orderBy(F.desc("count"), "gram").limit(FREQUENT).toArrow())
    gram, number = (top.column(c).to_numpy() for c in ("gram", "count"))
    order = np.argsort(gram.view(U64))
    return gram.view(U64)[order], number[order]


def _sketches(docs: DataFrame, width: int, share: tuple[int, int], frequent) -> DataFrame:
    """For each row: doc_id, a key of its text, the id and size of its n-gram set, a row
    number and, once per set and task, the parity sketch and the prefix."""
    num, den = share
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def sketch(batches):
        often, counts = known.value
        seen: set[int] = set()
        row = TaskContext.get().partitionId() << 32
        for batch in blocks(batches, "text"):
            gram, first = shingles(words(batch.column("text")), width)
            sid, size, parity, fine, prefix = [], [], [], [], []
            for i in range(batch.num_rows):
                own = np.unique(gram[first[i]:first[i + 1]])
                n = len(own)
                name = _set_id(own)
                sid.append(name)
                size.append(n)
                # A set too small to link with one that has one n-gram more has only equals.
                if name in seen or den * n < num * (n + 1):
                    parity.append(None)
                    fine.append(None)
                    prefix.append(None)
                    continue
                seen.add(name)
                parity.append(_parity(own, 64 * _PARITY).view(np.int64))
                fine.append(_parity(own, max(64 * _PARITY, 2 << n.bit_length())).tobytes())
                at = np.minimum(np.searchsorted(often, own), len(often) - 1) if len(often) else None
                rank = np.where(often[at] == own, counts[at], 0) if at is not None else np.zeros(n, int)
                length = n - -(-num * n // den) + 1
                prefix.append(own[np.lexsort((own, rank))[:length]].view(np.int64))
            row += len(sid)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("key"), pa.array(sid, pa.int64()),
                 pa.array(size, pa.int32()), pa.array(np.arange(row - len(sid), row)),
                 pa.array(parity, pa.list_(pa.int64())), pa.array(fine, pa.binary()),
                 pa.array(prefix, pa.list_(pa.int64()))],
                ["doc_id", "key", "sid", "n", "row", "parity", "fine", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("key")).mapInArrow(
        tidy(sketch), "doc_id long, key long, sid long, n int, row long, parity array<long>, fine binary, prefix array<long>")


def _set_id(own: np.ndarray) -> int:
    return int(mix(np.array([mix(own).sum(dtype=U64) + U64(len(own))])).view(np.int64)[0])


def _parity(own: np.ndarray, buckets: int) -> np.ndarray:
    """One bit for each of ``buckets`` (a power of two): whether an odd number of n-grams is in it."""
    odd = np.bincount((own >> U64(65 - buckets.bit_length())).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8))


def _folded(fine: np.ndarray, size: int) -> np.ndarray:
    """A parity sketch of ``size`` bytes from a finer one: neighbouring buckets become one."""
    bits = np.unpackbits(fine)
    return np.packbits(np.bitwise_xor.reduce(bits.reshape(size * 8, -1), axis=1))


def _near(a: str, b: str, share: tuple[int, int]) -> Column:
    """Whether the classes may link, by sizes, positions and parities.

    Two classes need to meet only in the first n-gram that they share. There, what is left of
    both has to hold all that they share; at most later ones it is too little.

    ``intersection / union >= num / den`` is the same as
    ``differences * (den + num) <= sizes * (den - num)``.
    """
    num, den = share
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    sizes = x("n") + y("n")
    most = F.least(x("n") - x("pos"), y("n") - y("pos"))
    odd = sum((F.bit_count(x(f"p{k}").bitwiseXOR(y(f"p{k}"))) for k in range(_PARITY)), F.lit(0))
    fits = lambda differences: differences * (den + num) <= sizes * (den - num)
    return (fits(F.abs(x("n") - y("n"))) & fits(sizes - 2 * most) & fits(odd))


def _heads(sets: DataFrame) -> DataFrame:
    """One row with a prefix for each class, of those that several tasks made."""
    heads = sets.filter("prefix is not null")
    again = stored(heads.groupBy("sid").agg(F.min("row").alias("one"), F.count("*").alias("rows"))
                   .filter("rows > 1").select("sid", "one"), "again")
    return join_checked(heads, again, "sid", "left").filter("one is null or row = one")


def _packed(batches):
    """``part, grams`` for each batch of ``row, n, prefix``: 32 bits of each prefix n-gram, the row it
    is from, and the row's size and the n-gram's position as one number."""
    for batch in batches:
        prefix = batch.column("prefix")
        gram, length = prefix.flatten().to_numpy().view(U64), pc.list_value_length(prefix).to_numpy()
        if not len(gram):
            continue
        row = np.repeat(batch.column("row").to_numpy(), length)
        pos = np.arange(len(gram)) - np.repeat(np.cumsum(length) - length, length)
        place = (np.repeat(batch.column("n").to_numpy().astype(np.int64), length) << 32) + pos
        part = (gram % U64(PARTS)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        which, first = np.unique(part[order], return_index=True)
        grams = [planes((gram[at] >> U64(32)).astype(np.uint32)) + planes(np.diff(row[at], prepend=0)) + planes(place[at])
                 for at in np.split(order, first[1:])]
        yield pa.record_batch([pa.array(which), pa.array(grams, pa.binary())], ["part", "grams"])


def _partnered(mark: np.ndarray, n: np.ndarray, pos: np.ndarray, share: tuple[int, int]) -> np.ndarray:
    """Which members of groups with equal ``mark``, side by side, may link with another one there, by sizes and
    positions (see ``_near``). Groups of more than _SEARCHED members stay whole."""
    num, den = share
    room = (n - pos) * (den + num) // num  # the most that both sizes may add up to
    may = np.zeros(len(mark), bool)
    for k in range(1, _SEARCHED):
        x = np.flatnonzero(mark[k:] == mark[:-k])
        if not len(x):
            return may
        x = x[n[x] + n[x + k] <= np.minimum(room[x], room[x + k])]
        may[x] = may[x + k] = True
    _, group, members = np.unique(mark, return_inverse=True, return_counts=True)
    return may | (members[group] > _SEARCHED)


def _groups(heads: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The classes that meet in each prefix n-gram: ``gram, row, pos, members, hub, top``. ``hub``: the first or
    last member, ``top``: the last. Different n-grams may fall together, which only adds candidates."""
    def group(part: int, rows: list) -> pa.RecordBatch:
        cut = [np.split(x, [len(x) // 5, len(x) // 5 * 3]) for x in rows]  # 4, 8 and 8 bytes each
        mark = np.concatenate([unplaned(x, np.uint32) for x, _, _ in cut])
        row = np.concatenate([np.cumsum(unplaned(x, np.int64)) for _, x, _ in cut])
        place = np.concatenate([unplaned(x, np.int64) for _, _, x in cut])
        order = np.lexsort((row, mark))
        same = mark[order][1:] == mark[order][:-1]
        order = order[np.append(same, False) | np.append(False, same)]
        order = order[_partnered(mark[order], place[order] >> 32, place[order] & 0xFFFFFFFF, share)]
        mark, row, place = mark[order].astype(np.int64), row[order], place[order]
        _, first, which, members = np.unique(mark, return_index=True, return_inverse=True, return_counts=True)
        low, high = row[first][which], row[first + members - 1][which]
        return pa.record_batch([pa.array(mark * PARTS + part), pa.array(row), pa.array(place & 0xFFFFFFFF),
                                pa.array(members[which]), pa.array((row == low) | (row == high)), pa.array(row == high)],
                               ["gram", "row", "pos", "members", "hub", "top"])

    def groups(batches):
        for part, rows in parts(batches, "grams"):
            yield group(part, rows)

    return (heads.select("row", "n", "prefix").mapInArrow(tidy(_packed), "part int, grams binary")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(tidy(groups), "gram long, row long, pos long, members long, hub boolean, top boolean"))


def _link(docs: DataFrame, sets: DataFrame, width: int, share: tuple[int, int]) -> DataFrame:
    """Verified pairs of classes that connect all that link."""
    single = _heads(sets)
    heads = stored(single.select("sid", "row", "n", "key", "parity", "fine"), "heads")
    parity = heads.select("sid", "row", "n", *[F.col("parity")[k].alias(f"p{k}") for k in range(_PARITY)])
    meets = stored(stored(_groups(single, share), "groups").join(parity, "row").drop("row"), "meets")

    def pairs(x: DataFrame, y: DataFrame, rule: Column) -> DataFrame:
        return (x.alias("x").join(y.alias("y"), (F.col("x.gram") == F.col("y.gram")) & rule & _near("x", "y", share))
                .select(F.least("x.sid", "y.sid").alias("a"), F.greatest("x.sid", "y.sid").alias("b")).distinct())

    # Most groups have two members, which need to meet once only.
    tested = stored(pairs(meets.filter("members > 2 or not top"), meets.filter("hub and (members > 2 or top)"),
                          F.col("x.sid") != F.col("y.sid")), "tested")
    links = _verified(docs, heads, tested, width, share)
    # Groups of up to three members are compared in full by now.
    crowded = meets.filter("members > 3")

    def apart() -> DataFrame:
        """The members of groups that lie in several components, with those and the group's hubs."""
        rooted = (crowded.join(components(links).toDF("sid", "root"), "sid", "left")
                  .withColumn("root", F.coalesce("root", "sid")))
        drawn = [F.min_by("sid", F.xxhash64("sid", F.lit(k))) for k in range(HUBS)]
        parts = (rooted.groupBy("gram").agg(F.min("root").alias("one"), F.max("root").alias("other"),
                                            F.array(*drawn).alias("hubs")).filter("one <> other"))
        return stored(rooted.join(parts.select("gram", "hubs"), "gram"), "apart")

    rooted = apart()
    hubs = rooted.filter(F.array_contains("hubs", F.col("sid")))
    more = stored(pairs(rooted, hubs, F.col("x.root") != F.col("y.root")).join(tested, ["a", "b"], "left_anti"), "more")
    links = links.union(_verified(docs, heads, more, width, share))
    rooted, tested = apart(), tested.union(more)
    rest = pairs(rooted, rooted, F.col("x.root") < F.col("y.root")).join(tested, ["a", "b"], "left_anti")
    return links.union(_verified(docs, heads, rest, width, share))


def _verified(docs: DataFrame, heads: DataFrame, pairs: DataFrame, width: int,
              share: tuple[int, int]) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    num, den = share

    def possible(batches):
        for batch in batches:
            keep = []
            for x, y, sizes in zip(batch.column("x"), batch.column("y"), batch.column("sizes").to_pylist()):
                x, y = (np.frombuffer(v.as_buffer(), np.uint8) for v in (x, y))
                size = min(len(x), len(y))
                odd = int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum())
                keep.append(odd * (den + num) <= sizes * (den - num))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    fine = heads.select("sid", "fine", "n")
    pairs = stored(pairs.join(fine.toDF("a", "x", "nx"), "a").join(fine.toDF("b", "y", "ny"), "b")
                   .select("a", "b", "x", "y", (F.col("nx") + F.col("ny")).alias("sizes"))
                   .mapInArrow(tidy(possible), "a long, b long"), "possible")
    members = pairs.select(F.explode(F.array("a", "b")).alias("sid")).distinct()
    keys = stored(heads.select("sid", "key").join(members, "sid").select("key").distinct(), "keys")

    def whole(batches):
        done: set[int] = set()  # copies of a text lie side by side as often as not
        for batch in blocks(batches, "text"):
            gram, first = shingles(words(batch.column("text")), width)
            own = {_set_id(x): x.tobytes() for x in (np.unique(gram[a:b]) for a, b in zip(first[:-1], first[1:]))}
            new = [sid for sid in own if sid not in done]
            if len(done) < 1_000_000:
                done.update(new)
            yield pa.record_batch([pa.array(new, pa.int64()), pa.array([own[x] for x in new], pa.binary())],
                                  ["sid", "grams"])

    texts = join_checked(docs.select("text", F.xxhash64("text").alias("key")), keys, "key", "left_semi")
    grams = stored(texts.select("text").mapInArrow(tidy(whole), "sid long, grams binary")
                   .dropDuplicates(["sid"]), "grams")

    def similar(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), U64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                keep.append(den * same >= num * (len(both) - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(pairs.join(grams.toDF("a", "x"), "a").join(grams.toDF("b", "y"), "b")
                  .mapInArrow(tidy(similar), "a long, b long"), "links")
