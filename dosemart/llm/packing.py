"""Packing tokenised documents into sequences of fixed length, like with like.

Documents longer than a sequence fill whole ones first. What remains is packed by
lexical retrieval: documents that share rare tokens are sorted into the same shard, and
an inverted index over the tokens of a shard, scored
with BM25, returns unused neighbours of a seed document, which fill up its sequence.
The last one is cut to fit, and the rest of it seeds the next sequence. Only
the last sequence of a shard can be short.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosemart.llm.tables import stored
from dosemart.llm.textblocks import U64, Words, blocks, tidy, words

WINDOW = 2048
END_OF_TEXT = 1
#: Documents, and tokens, of a shard: its index is in memory.
SHARD, SHARD_TOKENS = 2048, 8 << 20
#: Rankings of the vocabulary by which documents are sorted into shards.
KEYS = 3
#: Ranges of positions at most, and documents of each at least.
PARTS, PART_ROWS = 100, 256
#: Tokens of a seed that are looked up: those with the highest weights.
QUERY_TERMS = 12
#: BM25's saturation of repeated terms, and how much the length of a document counts.
K1, B = 1.2, 0.75
#: Words whose ids a Python worker remembers, at about 25 bytes each.
REMEMBERED = 1_000_000


#: Letters with ASCII marks behind them, which the tokenizer parts. Apostrophes can begin a suffix.
_MARKED = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]+)")


class Encoder:
    """Token ids of whole columns of texts, each distinct word encoded once.

    The tokenizer parts a text at blanks, puts it in lower case and works on the parts
    alone, so a text's ids are those of its words in turn. Words of letters go through a
    faster byte-pair encoder with the same vocabulary, everything else through the
    tokenizer itself, as do texts that may hold its special tokens.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(file)
        self._merge, self._id_of_rank = _byte_pairs(self._whole)
        self._forget()
        self._marks = np.zeros(128, np.uint32)
        for mark in ".,":
            self._marks[ord(mark)], = self._ids(mark)

    def _forget(self) -> None:
        """Three arrays by hash, and the ids of all words one after another."""
        self._hash, self._at, self._size = np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._pool = np.zeros(1, np.uint32)
        self._tails: dict[str, list[int]] = {}

    def _ids(self, text: str) -> list[int]:
        return self._whole.encode(text, add_special_tokens=False).ids

    def _word(self, word: str) -> np.ndarray | list[int]:
        if not word.isalpha() and (parts := _MARKED.fullmatch(word)) and parts[1].isalpha():
            if (marks := self._tails.get(parts[2])) is None:
                marks = self._tails[parts[2]] = self._ids(parts[2])
            return [*self._word(parts[1]), *marks]
        low = word.lower()
        if low.isalpha() and "Σ" not in word and (low.isascii() or unicodedata.is_normalized("NFC", word)):
            ranks = self._merge(low.encode() + WORD_END)
            if len(ranks) > 1:  # a word that is one token may have no merges that lead to it
                return self._id_of_rank[ranks]
        return self._ids(word)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where those of each text begin."""
        w = words(column, marks=True)
        if not len(w.hash):
            return np.zeros(0, np.uint32), np.zeros(len(column) + 1, np.int64)
        value, example, which = np.unique(w.hash, return_index=True, return_inverse=True)
        self._learn(w, value, example)
        known = np.searchsorted(self._hash, value)
        size = self._size[known][which]
        length = size + (w.mark > 0)
        first = np.concatenate([[0], np.cumsum(length)])
        source = np.repeat(self._at[known][which] - first[:-1], length) + np.arange(first[-1])
        ids = self._pool[np.minimum(source, len(self._pool) - 1)]
        marked = np.flatnonzero(w.mark)
        ids[first[marked] + size[marked]] = self._marks[w.mark[marked]]
        return ids, first[w.first]

    def _learn(self, w: Words, value: np.ndarray, example: np.ndarray) -> None:
        if len(self._hash) + len(value) > REMEMBERED:
            self._forget()
        new = ~np.isin(value, self._hash, assume_unique=True)
        found = [self._word(w.text(k)) for k in example[new].tolist()]
        size = np.array([len(x) for x in found], np.int64)
        at = len(self._pool) + np.cumsum(size) - size
        where = np.searchsorted(self._hash, value[new])
        self._hash, self._at, self._size = (np.insert(a, where, b) for a, b in (
            (self._hash, value[new]), (self._at, at), (self._size, size)))
        if found:
            self._pool = np.concatenate([self._pool, *found]).astype(np.uint32)


#: Ends a word in the byte-pair encoder; no UTF-8 text has this byte.
WORD_END = b"\xff"


def _byte_pairs(tokenizer):
    """A byte-pair encoder over the tokenizer's merges: a function from the bytes of a
    word to ranks, and the token id of each rank. The vocabulary lists single bytes, then
    bytes that end a word, then merges in order; a word's end has to merge first."""
    import tiktoken

    # Byte-level vocabularies spell printable Latin-1 bytes as themselves, the others as U+0100 on.
    same = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in same]
    byte = {chr(b): b for b in same} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks, id_of_rank = {}, np.zeros(tokenizer.get_vocab_size(), np.uint32)
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        ends = token != "</w>" and token.endswith("</w>")
        rank = (number + 256) % 512 if number < 512 else number
        ranks[bytes(byte[c] for c in token.removesuffix("</w>" if ends else "")) + WORD_END * ends] = rank
        id_of_rank[rank] = number
    encoding = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
    return encoding._core_bpe.encode_single_piece, id_of_rank


class Index:
    """BM25 over the tokens of a shard's documents."""

    def __init__(self, documents: list[np.ndarray]):
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in documents))
        size = np.array([len(d) for d in documents], float)
        owner = np.repeat(np.arange(len(documents)), [len(t) for t in terms])
        term, count = np.concatenate(terms), np.concatenate(counts).astype(float)
        order = np.argsort(term, kind="stable")
        self.owner = owner[order]
        self.first = np.searchsorted(term[order], np.arange(int(term.max(initial=0)) + 2))
        holders = np.diff(self.first)
        rarity = np.log1p((len(documents) - holders + 0.5) / (holders + 0.5))
        full = count * (K1 + 1) / (count + K1 * (1 - B + B * size[owner] / max(1.0, size.mean())))
        weight = full * rarity[term]
        self.weight = weight[order]
        # Terms of the shard's documents that others hold too, the weightiest first.
        weight[holders[term] < 2] = 0
        self.query, at = [], 0
        for t in terms:
            own = weight[at:at + len(t)]
            top = np.argpartition(-own, QUERY_TERMS)[:QUERY_TERMS] if len(t) > QUERY_TERMS else np.arange(len(t))
            self.query.append(t[top[own[top] > 0]])
            at += len(t)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a looked-up term with the seed, the best match first."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.query[seed]]
        if not spans:
            return np.zeros(0, int)
        owner = np.concatenate([self.owner[s] for s in spans])
        total = np.bincount(owner, np.concatenate([self.weight[s] for s in spans]), len(unused)) * unused
        found = np.flatnonzero(total)
        return found[np.argsort(-total[found], kind="stable")]


def pack(documents: list[np.ndarray], window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)``; every token is in exactly one."""
    size = np.array([len(d) for d in documents])
    start = size // window * window
    for i in np.flatnonzero(start):
        for at in range(0, int(start[i]), window):
            yield [(int(i), at, window)]
    unused = start < size
    order = iter(np.argsort(start - size, kind="stable").tolist())  # the longest remainders seed first
    index = Index(documents) if unused.any() else None
    seed = None
    while True:
        if seed is None:
            seed = next((i for i in order if unused[i]), None)
            if seed is None:
                return
        unused[seed] = False
        sequence, room, last = [], window, seed
        queue = iter(index.neighbours(seed, unused).tolist())
        while last is not None:
            length = min(room, int(size[last] - start[last]))
            sequence.append((last, int(start[last]), length))
            start[last] += length
            room -= length
            if not room:
                break
            last = next(queue, None)
            if last is None:  # nothing similar is left: go on with the next in line
                last = next((i for i in order if unused[i]), None)
            if last is not None:
                unused[last] = False
        yield sequence
        seed = last if last is not None and start[last] < size[last] else None


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end: int = END_OF_TEXT,
                   position: str | None = None) -> DataFrame:
    """Pieces of all rows of ``docs`` (doc_id, text) in sequences of at most ``window`` tokens.

    Returns doc_id, start (the document's tokens before the piece), length, ids (the
    piece's tokens, little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (its place there, from 0
    without gaps). ``tokenizer``: a tokenizer file that every executor can open.

    Each text ends with the token ``end``, so null and empty texts are that token
    alone. Repeated rows are packed each. Other columns are ignored. The texts are
    tokenised once and stored; then documents that share rare tokens are brought
    together, wherever they were read, and runs of SHARD documents are packed.

    ``position``: a column of numbers from 0 to 1 that say when a row's turn comes. Then
    rows are packed within ranges of positions, and sequence ids rise from range to range.
    """
    kind = _id_type(tokenizer)

    def encode(batches):
        encoder = _encoder(tokenizer)
        for batch in blocks(batches, "text"):
            column = batch.column("text")
            own, first = encoder.encode(column)
            special = pc.match_substring(column, "<|").fill_null(False).to_numpy(zero_copy_only=False)
            ids = [np.append(encoder._ids(column[i].as_py()) if special[i] else own[first[i]:first[i + 1]], end)
                   .astype(kind).tobytes() for i in range(batch.num_rows)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("position"), pa.array(ids, pa.binary())],
                                  ["doc_id", "position", "ids"])

    def pieces(batches):
        sequence = 0
        for ids, documents in _shards(batches, kind):
            rows = []
            for parts in pack(documents, window):
                offset = 0
                for i, start, length in parts:
                    rows.append((ids[i], start, length, documents[i][start:start + length].astype("<u4").tobytes(), len(documents[i]),
                                 sequence, offset))
                    offset += length
                sequence += 1
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    when = F.col(position).cast("double") if position else F.lit(0.0)
    tokens = stored(docs.select(F.col("doc_id").cast("long"), "text", when.alias("position")).mapInArrow(
        tidy(encode), "doc_id long, position double, ids binary"), "tokens")
    packed = _like_with_like(tokens, kind).mapInArrow(
        tidy(pieces), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    task = F.shiftleft(F.spark_partition_id().cast("long"), 40)
    return packed.withColumn("sequence_id", task + F.col("sequence_id"))


def _id_type(tokenizer: str) -> str:
    """How ids are stored: two bytes each if the vocabulary allows it."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def _shards(batches, kind: str) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and tokens of runs of documents, each within one range of positions."""
    ids, documents, tokens, current = [], [], 0, None
    for batch in batches:
        for doc, part, found in zip(*(batch.column(c) for c in ("doc_id", "part", "ids"))):
            if ids and (len(ids) == SHARD or tokens >= SHARD_TOKENS or part.as_py() != current):
                yield ids, documents
                ids, documents, tokens = [], [], 0
            ids.append(doc.as_py())
            documents.append(np.frombuffer(found.as_py(), kind))
            tokens += len(documents[-1])
            current = part.as_py()
    if ids:
        yield ids, documents


def _like_with_like(tokens: DataFrame, kind: str) -> DataFrame:
    """``doc_id, part, ids``, sorted so that documents with rare tokens in common lie together.

    Each of KEYS random rankings of the vocabulary puts rare tokens first more often, and
    a document's key is its first token there: two documents agree as likely as they
    overlap, weighted by rarity. Later keys order, and split, large groups of the first.
    """
    def holders(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for found in batch.column("ids"):
                own = np.unique(np.frombuffer(found.as_py(), kind))
                if own[-1] >= len(total):
                    total = np.concatenate([total, np.zeros(int(own[-1]) + 1 - len(total), np.int64)])
                total[own] += 1
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held, pa.int64()), pa.array(total[held], pa.int64())], ["token", "n"])

    # One row for each token of the vocabulary at most.
    counts = (tokens.select("ids").mapInArrow(tidy(holders), "token long, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).toArrow())
    token, n = (counts.column(c).to_numpy() for c in ("token", "n"))
    rows = int(n.max(initial=0))  # every document has the token that ends it
    ranks = np.zeros((KEYS, int(token.max(initial=0)) + 1), np.int32)
    # A token that no other document has brings nothing together, nor does one that all have.
    rarity = np.where(n > 1, np.log(np.maximum(rows, 1) / np.maximum(n, 1)), 0) + 1e-9
    for k in range(KEYS):
        wait = np.random.default_rng(k).exponential(size=ranks.shape[1])[token] / rarity
        ranks[k, token[np.argsort(wait, kind="stable")]] = np.arange(len(token))
    names = [f"key{k}" for k in range(KEYS)]

    def keyed(batches):
        for batch in batches:
            found = [np.frombuffer(x.as_py(), kind) for x in batch.column("ids")]
            keys = np.array([ranks[:, x].min(axis=1) for x in found], np.int32).reshape(-1, KEYS)
            for k, name in enumerate(names):
                batch = batch.append_column(name, pa.array(keys[:, k]))
            yield batch

    parts = max(1, min(PARTS, rows // PART_ROWS))
    part = F.least(F.floor(F.coalesce("position", F.lit(0.0)) * parts), F.lit(parts - 1)).cast("int")
    order = ["part", *names, "doc_id", "row"]  # the row parts equal documents
    return (tokens.select("doc_id", part.alias("part"), F.monotonically_increasing_id().alias("row"), "ids")
            .mapInArrow(tidy(keyed), "doc_id long, part int, row long, ids binary, " + ", ".join(f"{n} int" for n in names))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "part", "ids"))


_encoders: dict[str, Encoder] = {}


def _encoder(file: str) -> Encoder:
    """The encoder of this Python worker, which keeps its memory from task to task."""
    if file not in _encoders:
        _encoders[file] = Encoder(file)
    return _encoders[file]

