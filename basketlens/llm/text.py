"""Words and hashes of whole texts, computed on the UTF-8 bytes of an Arrow column.

A batch of texts is cut into slices of about a megabyte. Each slice is one byte
array with the offsets of its documents, so words, lines and their hashes come
from a handful of numpy operations instead of a Python loop over words. A null
text counts as empty everywhere in this subpackage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Arrays of 8 bytes for each byte of a slice are held several at a time, in every task.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for low, high in ranges:
        chosen[low : high + 1] = True
    return chosen


#: Bytes of words separated by ASCII white space.
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: First bytes of characters; their count is the number of code points.
FIRST_BYTE = ~byte_set((0x80, 0xBF))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so it adds no collisions)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


class _Tables(dict):
    """Tables that each process computes for itself; they are not sent along with tasks."""

    def __reduce__(self):
        return _Tables, ()


_powers = _Tables()


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        _powers[base] = table
    return table[:size]


class SpanHashes:
    """64-bit hashes of any spans of one byte array, equal for equal bytes."""

    def __init__(self, data: np.ndarray):
        keys = _BYTE_KEYS[data]
        keys *= _power_table(_BASE, len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(keys, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power_table(_INVERSE, len(self._sums))[start]
        return mix((self._sums[end] - self._sums[start]) * shift + (end - start).astype(np.uint64))


@dataclass
class Slice:
    """Consecutive whole documents of a batch: document i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Word i is data[start[i]:end[i]] in document doc[i]; document d owns words first[d]:first[d + 1]."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``limit`` bytes; a longer document has its own slice."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    count = len(texts)
    if not count:
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, count + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    low = 0
    while low < count:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield Slice(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


def find_words(part: Slice, members: np.ndarray) -> Words:
    """Maximal runs of bytes in ``members`` within each document."""
    inside = members[part.data]
    if not len(inside):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(part.size + 1, np.int64))
    opens, closes = inside.copy(), inside.copy()
    heads = part.offsets[:-1][part.offsets[:-1] < len(inside)]
    tails = part.offsets[1:][part.offsets[1:] > 0] - 1
    opens[1:] &= ~inside[:-1]
    opens[heads] = inside[heads]
    closes[:-1] &= ~inside[1:]
    closes[tails] = inside[tails]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, part.offsets)
    return Words(start, end, np.repeat(np.arange(part.size), np.diff(first)), first)


#: ASCII letters are 1, ASCII punctuation 2; apostrophes, bars, digits and all else are 0.
_KIND = np.zeros(256, np.uint8)
_KIND[0x41:0x5B] = _KIND[0x61:0x7B] = 1
_KIND[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~")] = 2


def find_pieces(part: Slice, with_space: bool) -> Words:
    """Words cut further wherever an ASCII letter meets ASCII punctuation.

    Tokenizers with the usual letters/digits/symbols split pattern never merge
    across these places, so each piece encodes alone as it does in its text.
    Apostrophes and bars do not cut: contractions and special tokens such as
    ``<|endoftext|>`` stay whole. ``with_space`` gives each piece the white
    space before it, and white space at the end of a text a piece of its own.
    """
    inside = NOT_SPACE[part.data]
    kind = _KIND[part.data]
    starts = np.zeros(len(inside) + 1, bool)
    starts[1:-1] = (inside[1:] & ~inside[:-1]) | ((kind[1:] ^ kind[:-1]) == 3)
    starts[part.offsets] = True
    ends = np.zeros(len(inside) + 1, bool)
    ends[1:-1] = (~inside[1:] & inside[:-1]) | ((kind[1:] ^ kind[:-1]) == 3)
    ends[part.offsets] = True
    if with_space:
        edges = np.flatnonzero(ends)
        start, end = edges[:-1], edges[1:]
    else:
        starts[:-1] &= inside
        starts[-1] = False
        ends[1:] &= inside
        ends[0] = False
        start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    first = np.searchsorted(start, part.offsets)
    return Words(start, end, np.repeat(np.arange(part.size), np.diff(first)), first)


def window_hashes(words: Words, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every run of ``length`` words within one document."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = hashes[:count].copy()
    for i in range(1, length):
        rolled *= _BASE
        rolled += hashes[i : i + count]
    at = np.flatnonzero(words.doc[:count] == words.doc[length - 1 :])
    return at, mix(rolled[at])


def distinct_within(doc: np.ndarray, values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each document in ascending order, and where each document's begin."""
    order = np.argsort(values)
    small = doc[order].astype(np.uint16 if count <= 1 << 16 else np.int64)
    order = order[np.argsort(small, kind="stable")]
    doc, values = doc[order], values[order]
    new = np.ones(len(doc), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    return values[new], np.searchsorted(doc[new], np.arange(count + 1))


def per_document(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``counts`` (bytes or words) over the ranges that ``offsets`` delimit."""
    sums = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which elements occur more than once, and which of them repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_, later


def covered(starts: np.ndarray, length, count: int) -> np.ndarray:
    """Which of ``count`` positions lie in a span of ``length`` from one of ``starts``."""
    change = np.bincount(starts, minlength=count + 1).astype(np.int64)
    change -= np.bincount(starts + length, minlength=count + 1)
    return np.cumsum(change[:-1]) > 0
