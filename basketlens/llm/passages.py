"""Find passages that documents share, also with small edits, and cut the later copies.

1. Each document gives seeds: hashes of six words out of seven, the fourth left open.
   Whether a seed is used depends on its own hash alone, so both copies of a passage
   use the same ones whatever was edited around them.
2. Every occurrence of a seed is joined to the one before it and to the first of all, never
   to all others. A passage found in a million documents costs a few million rows, not
   their pairs.
3. The matches of two documents are chained: a Fenwick tree finds, for each match, the best
   chain of earlier matches in the same order on both sides, less the cost of the gap.
4. The words around each chain are aligned, across words that were changed, added or left
   out. An alignment goes on beyond the chain, so a seed that was joined elsewhere loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.storage import stored
from basketlens.llm.text import ALPHANUMERIC, LOWER, SpanHashes, find_words, mix, slices

#: Places of a seed's words. With one open place, a seed also fits where every fifth word was changed.
SEED_PLACES = (0, 1, 2, 4, 5, 6)
#: One in so many seeds is used. With a fifth of the words changed, 97% of 50-word and 99% of 60-word passages keep one.
SAMPLING = 3
#: Occurrences of one seed in a batch of documents that are joined across batches; further ones are joined within it.
ACROSS = 16
MIN_WORDS = 50
#: Share of a passage's words that must agree, and the longest run of other words inside one.
MIN_IDENTITY = 0.8
MAX_GAP = 12
#: What each word between two matches costs a chain, on either side.
GAP_COST = 0.1
#: Words around a chain that are aligned as well.
MARGIN = 64


def _fingerprints(text: Column) -> Column:
    """The words of a text as two-byte fingerprints."""

    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            prints = []
            for part in slices(texts):
                part.data = LOWER[part.data]
                words = find_words(part, ALPHANUMERIC)
                short = (SpanHashes(part.data)(words.start, words.end) >> np.uint64(48)).astype("<u2")
                prints += [short[a:b].tobytes() for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)]
            yield pa.array(prints, pa.binary())

    return F.arrow_udf(fingerprints, "binary")(text)


def find_seeds(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the seeds used, where document i has words[offsets[i]:offsets[i + 1]]."""
    count = len(words) - SEED_PLACES[-1]
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    keys, hashes = mix(words), np.zeros(count, np.uint64)
    for place in SEED_PLACES:
        hashes *= np.uint64(0x9E3779B97F4A7C13)
        hashes += keys[place : place + count]
    hashes = mix(hashes)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero((hashes % np.uint64(SAMPLING) == 0) & (doc[:count] == doc[SEED_PLACES[-1] :]))
    return at, hashes[at]


def _seed_rows(prints: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and place of all seeds in a batch of fingerprints."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for part in slices(prints):
        offsets = part.offsets // 2
        at, hashes = find_seeds(part.data.view("<u2"), offsets)
        doc = np.searchsorted(offsets, at, "right") - 1
        found.append((hashes, doc + part.first, at - offsets[doc]))
    hashes, doc, at = (np.concatenate(x) for x in zip(*found, strict=True))
    return hashes, doc, at


def _occurrences(within: bool):
    """Seeds of a batch to join across batches (``hash``, ``doc_id``, ``at``), or those joined ``within`` it.

    A seed found in a large share of all documents has a bounded number of rows per batch to join.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            rank = np.empty(len(ids), np.int64)
            rank[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
            hashes, doc, at = _seed_rows(batch["words"])
            order = np.lexsort((at, rank[doc], hashes))
            hashes, doc, at = hashes[order], doc[order], at[order]
            new = np.ones(len(hashes), bool)
            new[1:] = hashes[1:] != hashes[:-1]
            first = np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0))
            far = np.arange(len(hashes)) - first >= ACROSS
            if within:
                i = np.flatnonzero(far)
                columns = [ids.take(pa.array(doc[i])), at[i], ids.take(pa.array(doc[i - 1])), at[i - 1]]
                names = ["doc_id", "at", "other_id", "there"]
            else:
                i = np.flatnonzero(~far)
                columns, names = [hashes[i].view(np.int64), ids.take(pa.array(doc[i])), at[i]], ["hash", "doc_id", "at"]
            arrays = [c if isinstance(c, pa.Array) else pa.array(c, pa.int64() if n == "hash" else pa.int32()) for c, n in zip(columns, names, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return find


def _matches(docs: DataFrame) -> DataFrame:
    """Places of common seeds: ``doc_id``, ``at``, and an earlier place ``there`` in ``other_id``."""
    kind = dict(docs.dtypes)["doc_id"]
    spots = docs.mapInArrow(_occurrences(within=False), f"hash long, doc_id {kind}, at int")
    order = Window.partitionBy("hash").orderBy("doc_id", "at")
    spot = F.struct("doc_id", "at")
    joined = spots.withColumns({"last": F.lag(spot).over(order), "first": F.first(spot).over(order)}).where("last IS NOT NULL")
    earlier = F.explode(F.array_distinct(F.array("last", "first")))
    across = joined.select("doc_id", "at", earlier.alias("e")).select("doc_id", "at", F.col("e.doc_id").alias("other_id"), F.col("e.at").alias("there"))
    return across.unionByName(docs.mapInArrow(_occurrences(within=True), f"doc_id {kind}, at int, other_id {kind}, there int"))


def merge_matches(at: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Join matches that follow each other at the same distance: rows of start, end, other start and other end."""
    order = np.lexsort((at, at - there))
    at, there = at[order], there[order]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at - there) != 0) | (np.diff(at) > MAX_GAP)
    last = np.append(np.flatnonzero(new)[1:], len(at)) - 1
    blocks = np.stack([at[new], at[last] + 1, there[new], there[last] + 1], axis=1)
    return blocks[np.lexsort((blocks[:, 2], blocks[:, 0]))]


def chain(blocks: np.ndarray) -> list[list[int]]:
    """Chains of blocks in ascending order on both sides, the best first; each block is in one chain.

    ``blocks`` are sorted by start. A chain scores the words of its blocks, less GAP_COST
    for each word between them. As that cost is a difference of places, the best chain to
    continue is a maximum over all that end before a block: a prefix of a Fenwick tree.
    """
    rows = blocks.tolist()
    if len(rows) == 1:
        return [[0]]
    ends = sorted({r[3] for r in rows})
    place = {e: i + 1 for i, e in enumerate(ends)}
    tree = [(0.0, -1)] * (len(ends) + 1)
    starts_at = np.searchsorted(ends, blocks[:, 2], "right").tolist()
    waiting = iter(sorted(range(len(rows)), key=lambda i: rows[i][1]))
    ready, score, before = next(waiting, None), [0.0] * len(rows), [-1] * len(rows)
    for i, (start, end, other_start, _) in enumerate(rows):
        while ready is not None and rows[ready][1] <= start:
            value = score[ready] + GAP_COST * (rows[ready][1] + rows[ready][3]), ready
            at = place[rows[ready][3]]
            while at < len(tree):
                tree[at] = max(tree[at], value)
                at += at & -at
            ready = next(waiting, None)
        at, best = starts_at[i], (0.0, -1)
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gained = best[0] - GAP_COST * (start + other_start) if best[1] >= 0 else 0.0
        score[i] = end - start + max(0.0, gained)
        before[i] = best[1] if gained > 0 else -1
    chains, used = [], set()
    for i in sorted(range(len(rows)), key=lambda i: -score[i]):
        found = []
        while i >= 0 and i not in used:
            used.add(i)
            found.append(i)
            i = before[i]
        if found:
            chains.append(found[::-1])
    return chains


_CHAIN = "struct<low: int, other_low: int, size: int, other_size: int, at: array<int>, there: array<int>>"


def _chains(matches: Column) -> Column:
    """Chains of two documents' matches, each with the words to align and the places of its blocks in them."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            rows = []
            for row in lists:
                at, there = (row.values.field(i).to_numpy() for i in range(2))
                blocks, found = merge_matches(at, there), []
                for members in chain(blocks):
                    part = blocks[members]
                    low, other_low = (max(0, int(part[0, i]) - MARGIN) for i in (0, 2))
                    found.append(
                        {
                            "low": low, "other_low": other_low,
                            "size": int(part[-1, 1]) + MARGIN - low, "other_size": int(part[-1, 3]) + MARGIN - other_low,
                            "at": (part[:, 0] - low).tolist(), "there": (part[:, 2] - other_low).tolist(),
                        }
                    )
                rows.append(found)
            ints = [(n, pa.int32()) for n in ("low", "other_low", "size", "other_size")]
            yield pa.array(rows, pa.list_(pa.struct([*ints, ("at", pa.list_(pa.int32())), ("there", pa.list_(pa.int32()))])))

    return F.arrow_udf(find, f"array<{_CHAIN}>")(matches)


def _same_run(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common prefix."""
    low, size = 0, 64
    while low < min(len(a), len(b)):
        high = min(low + size, len(a), len(b))
        wrong = a[low:high] != b[low:high]
        if wrong.any():
            return low + int(wrong.argmax())
        low, size = high, size * 4
    return low


def follow(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of equal words in ``a`` and ``b`` from their starts on, across edits.

    After a difference it goes on at the nearest two words that agree again. Equal
    words earn a point and others cost one; the places end where the score is highest.
    """
    here, there = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    x = y = score = best = 0
    kept = 1
    while True:
        size = _same_run(a[x:], b[y:])
        here.append(np.arange(x, x + size))
        there.append(np.arange(y, y + size))
        x, y, score = x + size, y + size, score + size
        if score > best:
            best, kept = score, len(here)
        same = a[x : x + MAX_GAP + 2, None] == b[None, y : y + MAX_GAP + 2]
        i, j = np.nonzero(same[:-1, :-1] & same[1:, 1:])
        if not len(i):
            break
        nearest = np.lexsort((i + j, np.maximum(i, j)))[0]
        i, j = int(i[nearest]), int(j[nearest])
        single = np.flatnonzero(same.diagonal()[:i]) if i == j else np.zeros(0, np.int64)
        here.append(x + single)
        there.append(y + single)
        x, y, score = x + i, y + j, score + 2 * len(single) - max(i, j)
        if score < best - MAX_GAP:
            break
    return np.concatenate(here[:kept]), np.concatenate(there[:kept])


def longest_alike(at: np.ndarray, there: np.ndarray) -> slice:
    """The longest stretch of equal words that make up MIN_IDENTITY of the words it spans on either side."""
    width = np.concatenate([[0], np.cumsum(np.maximum(np.diff(at), np.diff(there)))])
    # Words i to j qualify if j - i + 1 >= MIN_IDENTITY * (width[j] - width[i] + 1).
    surplus = np.arange(len(at)) - MIN_IDENTITY * width
    lowest = np.minimum.accumulate(surplus)
    first = np.searchsorted(-lowest, -(surplus + 1 - MIN_IDENTITY + 1e-9))
    last = int(np.argmax(at - at[first]))
    return slice(int(first[last]), last + 1)


def compare(a: np.ndarray, b: np.ndarray, seeds: list[tuple[int, int]], min_words: int) -> list[tuple[int, int, int, int, int]]:
    """Passages around common seeds: start and end in ``a`` and in ``b``, and the number of equal words."""
    found, low, high, other_low, other_high = [], 0, 0, 0, 0
    for x, y in sorted(seeds):
        if low <= x < high and other_low <= y < other_high:
            continue
        back, other_back = follow(a[:x][::-1], b[:y][::-1])
        ahead, other_ahead = follow(a[x:], b[y:])
        at = np.concatenate([x - 1 - back[::-1], x + ahead])
        there = np.concatenate([y - 1 - other_back[::-1], y + other_ahead])
        low, high, other_low, other_high = int(at[0]), int(at[-1]) + 1, int(there[0]), int(there[-1]) + 1
        rest = [(at, there)]
        while rest:
            at, there = rest.pop()
            alike = longest_alike(at, there) if len(at) else slice(0)
            same, other = at[alike], there[alike]
            if len(same) and same[-1] - same[0] + 1 >= min_words:
                found.append((int(same[0]), int(same[-1]) + 1, int(other[0]), int(other[-1]) + 1, len(same)))
                rest += [(at[: alike.start], there[: alike.start]), (at[alike.stop :], there[alike.stop :])]
    return found


def fewest_cover(spans: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The fewest of ``spans`` (start, end, ...) that together cover the same places."""
    chosen, reach, furthest = [], -1, None
    for span in sorted(spans):
        if furthest and span[0] > reach:
            if furthest[1] > reach:
                chosen.append(furthest)
                reach = furthest[1]
            furthest = None
        if furthest is None or span[1] > furthest[1]:
            furthest = span
    if furthest and furthest[1] > reach:
        chosen.append(furthest)
    return chosen

_FIELDS = ["start", "end", "other_start", "other_end", "same_words"]


def _align(words: Column, other_words: Column, at: Column, there: Column, min_words: int) -> Column:
    """Passages in two stretches of words that have the same words at ``at`` and ``there``."""

    def find(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = []
            for a, b, x, y in zip(*columns, strict=True):
                a, b = (np.frombuffer(v.as_py(), "<u2") for v in (a, b))
                rows.append([dict(zip(_FIELDS, p, strict=True)) for p in compare(a, b, list(zip(x.as_py(), y.as_py(), strict=True)), min_words)])
            yield pa.array(rows, pa.list_(pa.struct([(f, pa.int32()) for f in _FIELDS])))

    return F.arrow_udf(find, f"array<struct<{', '.join(f'{f}: int' for f in _FIELDS)}>>")(words, other_words, at, there)


def _widest(passages: Column, schema: str) -> Column:
    """The fewest of a document's passages that cover the same words, those with the smallest ``other_id`` if equal."""

    def choose(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            names = [field.name for field in lists.type.value_type]
            rows = [[dict(zip(names, p, strict=True)) for p in fewest_cover([tuple(d.values()) for d in row])] for row in lists.to_pylist()]
            yield pa.array(rows, lists.type)

    return F.arrow_udf(choose, schema)(passages)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``docs`` that also occur earlier: in a document with a smaller ``doc_id``, or further up in the same one.

    One row per passage: ``doc_id``, its ``start`` and ``end`` in words,
    ``other_id`` with ``other_start`` and ``other_end``, and ``same_words``.
    Words are runs of letters and digits in lower case. Null and short texts
    have no passages; neither have rows without an id. Rows that repeat an id are not
    told apart. Other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", _fingerprints(F.col("text")).alias("words"))
    docs = stored(docs, "words")
    pairs = _matches(docs).groupBy("doc_id", "other_id").agg(F.collect_list(F.struct("at", "there")).alias("matches"))
    chains = stored(pairs.select("doc_id", "other_id", F.explode(_chains(F.col("matches"))).alias("c")).select("doc_id", "other_id", "c.*"), "chains")
    # Only the words around a chain travel, two bytes each.
    part = lambda low, size: F.substring("words", 2 * F.col(low) + 1, 2 * F.col(size))
    mine = chains.join(docs, "doc_id").withColumn("words", part("low", "size"))
    others = docs.select(F.col("doc_id").alias("other_id"), F.col("words").alias("other_words"))
    both = mine.withColumnRenamed("words", "mine").join(others.withColumnRenamed("other_words", "words"), "other_id")
    both = both.withColumn("other_words", part("other_low", "other_size"))
    found = both.select(
        "doc_id", "other_id", "low", "other_low", F.inline(_align(F.col("mine"), F.col("other_words"), F.col("at"), F.col("there"), min_words))
    )
    shifted = found.select(
        "doc_id", "other_id", *((F.col(f) + F.col("other_low" if f.startswith("other") else "low")).alias(f) for f in _FIELDS[:4]), "same_words"
    )
    # A text that is compared with itself must not be found to repeat itself in place.
    shifted = shifted.where("doc_id <> other_id OR other_start < start")
    passage = F.struct("start", "end", "other_id", *_FIELDS[2:])
    passages = shifted.groupBy("doc_id").agg(F.collect_set(passage).alias("passages"))
    return passages.select("doc_id", F.inline(_widest(F.col("passages"), dict(passages.dtypes)["passages"]))).select(
        "doc_id", "other_id", *_FIELDS
    )


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each passage cut from every text but the first that has it; other rows unchanged."""
    spans = repeated_passages(docs, min_words).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("__spans"))

    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, lists in batches:
            done, lists = [], lists.to_pylist()
            for part in slices(texts):
                words = find_words(part, ALPHANUMERIC)
                for d in range(part.size):
                    low, high = part.offsets[d], part.offsets[d + 1]
                    keep = np.ones(high - low, bool)
                    for span in lists[part.first + d] or []:
                        word = words.first[d] + span["start"], words.first[d] + span["end"] - 1
                        keep[words.start[word[0]] - low : words.end[word[1]] - low] = False
                    done.append(part.data[low:high][keep].tobytes().decode())
            yield pa.array(done, pa.string())

    shorter = F.arrow_udf(cut, "string")(F.col("text"), F.col("__spans"))
    joined = docs.join(spans.withColumnRenamed("doc_id", "__cut_id"), F.col("doc_id") == F.col("__cut_id"), "left")
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(shorter)
    return joined.withColumn("text", text).select(docs.columns)
