"""Join documents whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

1. Each document gets a fingerprint of its n-gram set and MinHash band hashes. The
   numbers of bands and rows follow from the recall wanted at the threshold.
2. Documents with equal sets become one representative with a count, before
   anything else is shuffled.
3. Representatives that share a band hash are connected to the smallest one in the
   bucket, which costs one row for each, however full the bucket.
4. Within each connected candidate group, all pairs are verified on full n-gram sets.
   A large group is cut into blocks, and each pair of blocks is a task of its own.
   Tasks return link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.storage import stored
from basketlens.llm.text import (
    ALPHANUMERIC,
    LOWER,
    Slice,
    SpanHashes,
    distinct_within,
    find_words,
    mix,
    slices,
    window_hashes,
)

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: n-grams that one side of a verifying task holds on average.
BLOCK_NGRAMS = 500_000


def choose_bands(similarity: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows with the longest rows that still find ``recall`` of pairs at ``similarity``."""
    for rows in range(max_hashes, 0, -1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-min(similarity**rows, 1 - 1e-12))))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no banding reaches this recall within max_hashes")


def _ngram_sets(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes by document; a text of fewer words is one n-gram."""
    part.data = LOWER[part.data]
    words = find_words(part, ALPHANUMERIC)
    hashes = SpanHashes(part.data)(words.start, words.end)
    at, grams = window_hashes(words, hashes, n)
    short = np.flatnonzero((np.diff(words.first) < n) & (np.diff(words.first) > 0))
    whole = np.array([mix(np.bitwise_xor.reduce(mix(hashes[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True))[0]
                      for a, b in zip(words.first[short], words.first[short + 1], strict=True)], np.uint64)
    return distinct_within(np.concatenate([words.doc[at], short]), np.concatenate([grams, whole]), part.size)


def _signature(text: Column, n: int, bands: int, rows: int) -> Column:
    """Fingerprint of the n-gram set, its size, and one hash for each band; null without words."""
    numbers = np.random.default_rng(5)
    factors = numbers.integers(0, 1 << 32, bands * rows, np.uint32) | np.uint32(1)
    shifts = numbers.integers(0, 1 << 32, bands * rows, np.uint32)

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for part in slices(texts):
                grams, first = _ngram_sets(part, n)
                sizes = np.diff(first)
                full = sizes > 0
                sums = [np.zeros(part.size, np.uint64) for _ in range(2)]
                keys = np.zeros((part.size, bands), np.uint64)
                if full.any():
                    begin = first[:-1][full]
                    for total, values in zip(sums, (grams, mix(grams)), strict=True):
                        total[full] = np.add.reduceat(values, begin)
                    low = (grams >> np.uint64(32)).astype(np.uint32)
                    for k in range(bands * rows):
                        least = np.minimum.reduceat(low * factors[k] + shifts[k], begin)
                        keys[full, k // rows] = mix(keys[full, k // rows] + least + np.uint64(1))
                found.append((sizes, *sums, keys))
            sizes, one, two, keys = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (
                np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros((0, bands), np.uint64))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(sizes) + 1) * bands, pa.int32()), pa.array(keys.ravel().view(np.int64))
            )
            columns = [pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), pa.array(sizes, pa.int64()), lists]
            names = ["one", "two", "ngrams", "bands"]
            yield pa.StructArray.from_arrays(columns, names, mask=pa.array(sizes == 0))

    return F.arrow_udf(sign, "struct<one: bigint, two: bigint, ngrams: bigint, bands: array<bigint>>")(text)


def _verify(n: int, similarity: float):
    """Compare the n-gram sets of one group's block with another's, or with itself."""

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        # Rows that repeat an id would be compared with themselves.
        _, once = np.unique(table["rep"].to_numpy(), return_index=True)
        table = table.take(pa.array(once)).combine_chunks()
        sets, sizes = [], []
        for part in slices(table["text"]):
            grams, first = _ngram_sets(part, n)
            sets.append(grams)
            sizes.append(np.diff(first))
        sizes = np.concatenate(sizes)
        begin = np.cumsum(sizes) - sizes
        _, grams = np.unique(np.concatenate(sets), return_inverse=True)
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        across = block.min() != block.max()
        links, root = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
        seen = np.zeros(grams.max() + 1, np.int32)
        for i in range(len(sizes)):
            own = grams[begin[i] : begin[i] + sizes[i]]
            seen[own] = 1
            shared = np.add.reduceat(seen[grams], begin)
            seen[own] = 0
            similar = shared >= similarity * (sizes + sizes[i] - shared) - 1e-9
            similar[i] = False
            if across:
                similar &= block != block[i]
            links[i] = copies[similar].sum()
            if similar.any():
                joined = np.unique(np.append(root[similar], root[i]))
                root[np.isin(root, joined)] = joined[0]
        ids = table["rep"]
        return pa.table({"rep": ids, "root": ids.take(pa.array(root)), "links": pa.array(links)})

    return verify


def near_duplicates(
    docs: DataFrame, n: int = NGRAM_WORDS, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``links`` and ``ngrams``.

    ``class_id`` is the smallest id that the document is connected to by links,
    its own without any. ``links`` counts the other documents at or above
    ``similarity``. Words are runs of letters and digits in lower case; a text
    of fewer than ``n`` words is one n-gram, and a text without words (null or
    empty) links to nothing. Rows without an id are left out, as nothing could
    refer to them. Rows that repeat an id count as further copies.
    """
    bands, rows = choose_bands(similarity, recall)
    kind = dict(docs.dtypes)["doc_id"]
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    signed = docs.select("doc_id", _signature(F.col("text"), n, bands, rows).alias("s")).select("doc_id", "s.*")
    signed = stored(signed, "signatures")
    sets = signed.where("ngrams IS NOT NULL").groupBy("one", "two")
    sets = stored(
        sets.agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("ngrams").alias("ngrams"), F.first("bands").alias("bands")),
        "ngram-sets",
    )

    buckets = sets.select("rep", F.posexplode("bands").alias("band", "key"))
    lowest = buckets.groupBy("band", "key").agg(F.min("rep").alias("b"), F.count("*").alias("size")).where("size > 1")
    edges = buckets.join(lowest, ["band", "key"]).select(F.col("rep").alias("a"), "b")
    group = connected_components(edges)
    group = group.union(group.select("label", "label").distinct()).toDF("rep", "group")

    members = group.join(sets.select("rep", "copies", "ngrams"), "rep")
    blocks = members.groupBy("group").agg(F.ceil(F.sum("ngrams") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    members = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    members = members.join(docs.withColumnRenamed("doc_id", "rep"), "rep")
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    verified = members.select("group", *pair, "rep", "block", "copies", "text").groupBy("group", "low", "high")
    found = verified.applyInArrow(_verify(n, similarity), f"rep: {kind}, root: {kind}, links: bigint")
    found = stored(found, "verified")

    label = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("others"))
    classes = sets.select("one", "two", "rep", "copies").join(links, "rep", "left")
    classes = classes.join(label.withColumnRenamed("node", "rep"), "rep", "left")
    classes = classes.select(
        "one",
        "two",
        F.coalesce("label", "rep").alias("class_id"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return signed.join(classes, ["one", "two"], "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("ngrams", F.lit(0)).alias("ngrams"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class left: the one with the smallest id.

    Rows without an id stay. Of rows that share an id, all stay or go together.
    """
    dropped = near_duplicates(docs).where("class_id <> doc_id").select("doc_id")
    return docs.join(stored(dropped, "duplicates"), "doc_id", "left_anti").select(docs.columns)
