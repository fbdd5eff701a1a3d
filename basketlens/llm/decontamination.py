"""Find benchmark passages in training documents and remove the documents that hold them.

Each task cuts its documents into shards of a few megabytes and builds a suffix
array over the words of each shard. Every suffix of every benchmark item is then
binary-searched in it; a hit on the first ``window`` words is extended to the
longest verbatim match. Documents are never shuffled: only the benchmark travels,
in blocks of bounded size, so its size is no limit either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.text import ALPHANUMERIC, LOWER, Slice, SpanHashes, find_words, slices

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_MATCHES = "array<struct<item_id: string, item_start: int, start: int, length: int>>"


def _hashed_words(part: Slice):
    part.data = LOWER[part.data]
    words = find_words(part, ALPHANUMERIC)
    return words, SpanHashes(part.data)(words.start, words.end)


@dataclass
class TestSuffixes:
    """Words of one block of benchmark items, and the suffixes long enough to be searched."""

    item_ids: list[str | None]
    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray
    item_first: np.ndarray
    starts: np.ndarray
    windows: np.ndarray

    @classmethod
    def build(cls, item_ids: list, texts: list, window: int) -> TestSuffixes:
        hashes, lengths = [], []
        for part in slices(pa.array(texts, pa.string())):
            words, hashed = _hashed_words(part)
            hashes.append(hashed)
            lengths.append(np.diff(words.first))
        found = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        lengths = np.concatenate(lengths) if lengths else np.zeros(0, np.int64)
        first = np.concatenate([[0], np.cumsum(lengths)])
        item = np.repeat(np.arange(len(lengths)), lengths)
        vocabulary, words = np.unique(found, return_inverse=True)
        windows = np.minimum(lengths, window)[item]
        starts = np.flatnonzero(first[item + 1] - np.arange(len(found)) >= windows)
        # 0 stands for any word that no item has; one at the end stops extensions.
        return cls(item_ids, vocabulary, np.append(words + 1, 0), item, first, starts, windows[starts])


#: Matching places that are held at once.
PAIRS = 1 << 18


def _suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of their first ``depth`` words, by prefix doubling."""
    rank, reach = words.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while reach < depth:
        following = np.zeros_like(rank)
        following[:-reach] = rank[reach:]
        keys = rank * (int(rank.max()) + 1) + following
        order = np.argsort(keys, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)]) + 1
        reach *= 2
    return order


def _bound(text: np.ndarray, order: np.ndarray, low, high, depth: int, wanted, after: bool) -> np.ndarray:
    """Binary-search the word at ``depth`` within each range of suffixes that agree before it."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        seen = text[order[np.minimum(middle, len(order) - 1)] + depth]
        right = open_ & ((seen <= wanted) if after else (seen < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _search(text: np.ndarray, order: np.ndarray, tests: TestSuffixes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of a text position and a test suffix that agree on the suffix's window, some PAIRS at a time.

    Each suffix has a range of the suffix array. Where a text and an item repeat the same
    words, the ranges hold many times more pairs than either has words.
    """
    suffix, low = np.arange(len(tests.starts)), np.zeros(len(tests.starts), np.int64)
    high = np.full(len(suffix), len(order))
    done = []
    for depth in range(int(tests.windows.max(initial=0))):
        wanted = tests.words[tests.starts[suffix] + depth]
        low, high = (_bound(text, order, low, high, depth, wanted, after) for after in (False, True))
        alive = low < high
        suffix, low, high = suffix[alive], low[alive], high[alive]
        ended = tests.windows[suffix] == depth + 1
        done.append((suffix[ended], low[ended], high[ended]))
        suffix, low, high = suffix[~ended], low[~ended], high[~ended]
    suffix, low, high = (np.concatenate(x) for x in zip(*done, strict=True))
    cuts = np.flatnonzero(np.diff(np.cumsum(high - low) // PAIRS)) + 1
    for suffix, low, high in zip(*(np.split(x, cuts) for x in (suffix, low, high)), strict=True):
        sizes = high - low
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        yield order[at], np.repeat(tests.starts[suffix], sizes)


def _shard_matches(part: Slice, tests: TestSuffixes):
    """Word counts, and (document, item, item word, document word, length) of maximal matches."""
    words, hashes = _hashed_words(part)
    counts, none = np.diff(words.first), np.zeros(0, np.int64)
    if not len(hashes) or not len(tests.starts):
        return counts, (none,) * 5
    near = np.minimum(np.searchsorted(tests.vocabulary, hashes), len(tests.vocabulary) - 1)
    ids = np.where(tests.vocabulary[near] == hashes, near + 1, 0)

    # A match lies in a run of benchmark words, at least as long as the shortest window.
    known = ids > 0
    breaks = np.ones(len(ids) + 1, bool)
    breaks[1:-1] = (words.doc[1:] != words.doc[:-1]) | (known[1:] != known[:-1])
    edges = np.flatnonzero(breaks)
    long_run = known[edges[:-1]] & (np.diff(edges) >= tests.windows.min())
    run_start, run_size = edges[:-1][long_run], np.diff(edges)[long_run]
    if not len(run_start):
        return counts, (none,) * 5
    # Runs stand one after another with a 0 behind each, so no match crosses into the next.
    shift = np.cumsum(run_size + 1) - run_size - 1
    source = np.arange(run_size.sum()) - np.repeat(np.cumsum(run_size) - run_size, run_size)
    place = source + np.repeat(shift, run_size)
    source += np.repeat(run_start, run_size)
    depth = int(tests.windows.max())
    text = np.zeros(shift[-1] + run_size[-1] + 1 + depth, np.int64)
    text[place] = ids[source]
    origin = np.zeros(len(text), np.int64)
    origin[place] = source

    # Keep the leftmost start of each match and extend it to the right.
    leftmost = []
    for at, test in _search(text, _suffix_array(text[: len(text) - depth], depth), tests):
        inner = (at > 0) & (test > tests.item_first[tests.item[test]]) & (text[at - 1] == tests.words[test - 1])
        leftmost.append((at[~inner], test[~inner]))
    at, test = (np.concatenate(x) for x in zip(*leftmost, strict=True))
    length = np.zeros(len(at), np.int64)
    left = tests.item_first[tests.item[test] + 1] - test
    growing = np.arange(len(at))
    while len(growing):
        reach = length[growing]
        same = reach < left[growing]
        growing, reach = growing[same], reach[same]
        growing = growing[text[at[growing] + reach] == tests.words[test[growing] + reach]]
        length[growing] += 1
    doc, item = words.doc[origin[at]], tests.item[test]
    start = origin[at] - words.first[doc]
    order = np.lexsort((test, start, doc))
    return counts, tuple(x[order] for x in (doc, item, test - tests.item_first[item], start, length))


def _match_column(text: Column, tests: TestSuffixes) -> Column:
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [(part.first, _shard_matches(part, tests)) for part in slices(texts)]
            counts = np.concatenate([x[0] for _, x in found] or [np.zeros(0, np.int64)])
            doc = np.concatenate([x[1][0] + first for first, x in found] or [np.zeros(0, np.int64)])
            item, item_start, start, length = (
                np.concatenate([x[1][k] for _, x in found] or [np.zeros(0, np.int64)]) for k in range(1, 5)
            )
            offsets = np.searchsorted(doc, np.arange(len(texts) + 1))
            ids = pa.array(tests.item_ids, pa.string()).take(pa.array(item))
            places = [pa.array(x, pa.int32()) for x in (item_start, start, length)]
            rows = pa.StructArray.from_arrays([ids, *places], ["item_id", "item_start", "start", "length"])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rows)
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), lists], ["n_words", "matches"])

    return F.arrow_udf(match, f"struct<n_words: bigint, matches: {_MATCHES}>")(text)


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[TestSuffixes]:
    """The benchmark in blocks of about ``block_bytes``; only one is on the driver at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / block_bytes))
    for k in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()
        yield TestSuffixes.build([r.item_id for r in rows], [r.text for r in rows], window)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Each row of ``docs`` with its verbatim matches in the benchmark.

    Words are runs of ASCII letters (either case), digits and characters beyond
    ASCII. A match is ``window`` or more consecutive words of an item, or the
    whole of a shorter item, extended as far as both texts agree. Adds

    - ``n_words``;
    - ``matches``: item, start word in the item and in the document, length;
    - ``items``: distinct items matched, sorted as strings;
    - ``n_hit``: document words inside any match.

    A null or empty text has no words and no matches; so does an empty
    benchmark. Repeated rows keep their own results. An item without an id
    still counts towards ``n_hit`` but is not listed.
    """
    parts = [_match_column(F.col("text"), tests) for tests in _blocks(benchmark, window, block_bytes)]
    found = docs.withColumn("n_words", F.array(*parts))
    found = found.withColumn("matches", F.flatten(F.col("n_words")["matches"])).withColumn(
        "n_words", F.col("n_words")[0]["n_words"]
    )
    # Spans in order of their start: each adds the words beyond the furthest end so far.
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    none = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto"))
    union = F.aggregate(
        spans,
        none,
        lambda seen, s: F.struct(
            (seen["hit"] + F.greatest(s["end"] - F.greatest(s["start"], seen["upto"]), F.lit(0))).alias("hit"),
            F.greatest(s["end"], seen["upto"]).alias("upto"),
        ),
        lambda seen: seen["hit"].cast("long"),
    )
    return found.withColumn("items", F.array_sort(F.array_compact(F.array_distinct("matches.item_id")))).withColumn(
        "n_hit", union
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, unchanged."""
    for tests in _blocks(benchmark, window, BLOCK_BYTES):
        docs = docs.where(F.size(_match_column(F.col("text"), tests)["matches"]) == 0)
    return docs


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items they come from."""
    found = benchmark_matches(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
        "items",
    )
