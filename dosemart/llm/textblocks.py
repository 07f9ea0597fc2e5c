"""Words of a whole Arrow column of texts as numpy arrays.

The bytes of all texts are handled together, without a Python object for each
word: a word is a pair of offsets and a 64-bit hash. About ten array passes
over the bytes replace tokenising text by text.
"""

from __future__ import annotations

import ctypes
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time, which bounds the scratch arrays (about 40 bytes each).
_PIECE = 1 << 20
_POWERS = 1 << 16

U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


_BYTE = np.arange(256, dtype=np.uint8)
#: A-Z become a-z; every other byte stays, so UTF-8 stays valid.
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: The blanks that part words: space and tab to carriage return.
BLANK = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
#: Everything but ASCII letters, digits and the bytes of non-ASCII characters.
_NOT_LETTER = ~(((LOWER >= 97) & (LOWER <= 122)) | ((_BYTE >= 48) & (_BYTE <= 57)) | (_BYTE >= 128))

_CODES = mix(np.arange(1, 257, dtype=U64))
_WEIGHTS = np.multiply.accumulate(np.full(_POWERS, 0x9E3779B97F4A7C15, U64))


def raw(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(at[-1] - at[0])
    if not size:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


@dataclass
class Words:
    """``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray  # lower-cased bytes of all texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    mark: np.ndarray | None = None

    def text(self, word: int) -> str:
        return self.data[self.start[word]:self.end[word]].tobytes().decode("utf-8", "replace")


def _punctuation(data: np.ndarray) -> np.ndarray:
    """Bytes of anything but letters and digits: ASCII, the Latin signs from U+0080
    to U+00BF and general punctuation (dashes, typographic quotes) from U+2000 on."""
    gap = _NOT_LETTER[data]
    for lead, seconds, size in ((0xC2, range(0x80, 0xC0), 2), (0xE2, (0x80, 0x81), 3)):
        at = np.flatnonzero(data == lead)
        at = at[np.isin(data[np.minimum(at + 1, len(data) - 1)], np.array(list(seconds), np.uint8))]
        for k in range(size):
            gap[np.minimum(at + k, len(data) - 1)] = True
    return gap


def words(column: pa.Array, letters: bool = False, marks: bool = False, blank: np.ndarray = BLANK) -> Words:
    """Words are the longest runs without ``blank`` bytes or, with ``letters``, of letters and
    digits. With ``marks``, a full stop or comma after a last ASCII letter is no part of
    its word but its ``mark``, and words with other characters than ASCII keep their capitals:
    what a capital with a combining mark becomes depends on how it is made small."""
    data, offsets = raw(column)
    gap = _punctuation(data) if letters else blank[data]
    edge = np.ones(len(data) + 1, bool)  # a word can begin at i: i - 1 is a gap or another text
    edge[1:] = gap
    edge[offsets] = True
    start = np.flatnonzero(~gap & edge[:-1])
    end = np.flatnonzero(~gap & edge_after(gap, offsets)) + 1
    lower = LOWER[data]
    mark = None
    if marks and (data >= 128).any():
        other = np.maximum.reduceat(data, start) >= 128 if len(start) else np.zeros(0, bool)
        step = np.zeros(len(data) + 1, np.int8)
        step[start[other]] += 1
        step[end[other]] -= 1
        lower = np.where(np.cumsum(step[:-1], dtype=np.int8) > 0, data, lower)
    if marks and len(end):
        last, before = lower[end - 1], lower[np.maximum(end - 2, 0)]
        split = ((last == 46) | (last == 44)) & (end - start > 1) & (before >= 97) & (before <= 122)
        mark = np.where(split, last, 0)
        end = end - split
        gap[end[split]] = True
    return Words(lower, start, end, np.searchsorted(start, offsets), _hashes(lower, gap, start, end), mark)


def edge_after(gap: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the byte after each is a gap or belongs to another text."""
    edge = np.ones(len(gap) + 1, bool)
    edge[:-1] = gap
    edge[offsets] = True
    return edge[1:]


def _hashes(data: np.ndarray, gap: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), U64)
    a = 0
    while a < len(start):
        b = max(a + 1, int(np.searchsorted(start, start[a] + _PIECE)))
        low, high = int(start[a]), int(end[b - 1])
        begins = start[a:b] - low
        where = np.arange(high - low) - np.repeat(begins, np.diff(begins, append=high - low))
        value = _CODES[data[low:high]] * _WEIGHTS[where & (_POWERS - 1)]
        value[gap[low:high]] = 0
        out[a:b] = np.add.reduceat(value, begins)
        a = b
    return mix(out + (end - start).astype(U64))


def shingles(w: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where those of each text begin.
    A text with fewer words has its whole sequence as its only one."""
    n = np.diff(w.first)
    total = len(w.hash)
    value = np.zeros(max(0, total - width + 1), U64)
    for k in range(width):
        value += w.hash[k:k + len(value)] * _WEIGHTS[k + 1]
    value = mix(value)
    runs = np.where(n >= width, n - width + 1, (n > 0).astype(n.dtype))
    first = np.concatenate([[0], np.cumsum(runs)])
    source = np.arange(first[-1]) + np.repeat(w.first[:-1] - first[:-1], runs)
    out = np.zeros(len(source), U64)
    inside = source < len(value)
    out[inside] = value[source[inside]]
    for i in np.flatnonzero((n > 0) & (n < width)):
        h = w.hash[w.first[i]:w.first[i + 1]]
        out[first[i]] = mix(np.array([(h * _WEIGHTS[width + 1:width + 1 + len(h)]).sum() + U64(len(h))]))[0]
    return out, first


def blocks(batches, column: str, most: int = 2 << 20):
    """The record batches cut so that the texts of each hold at most ``most``
    bytes (or are a single text), which bounds the arrays built from them."""
    for batch in batches:
        _, offsets = raw(batch.column(column))
        a = 0
        while a < batch.num_rows:
            b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + most, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b


def tidy(function):
    """``function`` over record batches, whose freed memory goes back to the system at the end.

    Python workers stay for later tasks, and allocators keep what they once had: more
    than half of a waiting worker's memory, which the executor beside it may need."""
    def run(batches):
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc has it
            trim(0)

    return run


def planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones and so on: those that are mostly zero compress well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def unplaned(data: np.ndarray, kind: type) -> np.ndarray:
    """The values of type ``kind`` that ``planes`` made these bytes of."""
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def parts(batches, column: str):
    """Each ``part`` of rows sorted by it, with the bytes that ``column`` holds in its rows."""
    rows = ((part, np.frombuffer(value.as_buffer(), np.uint8)) for batch in batches
            for part, value in zip(batch.column("part").to_pylist(), batch.column(column)))
    for part, found in itertools.groupby(rows, lambda r: r[0]):
        yield part, [value for _, value in found]
