"""Audit a chain of filters: what each removes, what others remove anyway, and at what cost.

Every document gets one flag for each filter. Documents of a part (one language, say)
are then counted by their combination of flags, which is all that any question about
the filters needs: n filters give a tensor of 2 x 2 x ... x 2 counts, and each figure is
a contraction that selects those that pass, those that fail, or all of them along each axis.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a filter can select along its axis of the counts.
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

WORD_BREAK = r"[\x09-\x0D\x20]+"


def failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each rule on its own content: too short, repetitive, shouting, or with markup."""
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    count = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": count < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * count,
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def with_copies_flagged(rows: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: whether a row with a smaller ``doc_id`` has the same ``key``.

    The first id of each key is joined back by key and id, so copies of one text
    are never gathered, however many there are. A row without an id has no smaller one.
    """
    first = rows.where("doc_id IS NOT NULL").groupBy(key).agg(F.min("doc_id").alias("doc_id"))
    first = first.select(key, "doc_id", F.lit(True).alias("is_first"))
    joined = rows.join(first, [key, "doc_id"], "left")
    return joined.withColumn(flag, F.col("is_first").isNull() & F.col("doc_id").isNotNull()).drop("is_first")


def selections(filters: int) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """All orders of the filters, the filter of each step, and what each figure selects along each axis.

    Selections have the shape (orders x steps, filters, 2).
    """
    orders = np.array(list(permutations(range(filters))))
    rank = np.argsort(orders, axis=1)
    axis, step = np.arange(filters), np.arange(filters)
    before = rank[:, None, :] < step[None, :, None]
    here = orders[:, :, None] == axis
    pick = lambda *cases: np.select([c[..., None] for c, _ in cases], [np.array(v) for _, v in cases], np.array(ALL))
    chosen = {
        "kept": pick((before | here, PASS)),
        "removed": pick((here, FAIL), (before, PASS)),
        "failing": pick((here, FAIL)),
        "unique_fails": pick((here, FAIL), (~here, PASS)),
    }
    return orders, orders.ravel(), {k: v.reshape(-1, filters, 2) for k, v in chosen.items()}


def contract(counts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Sum a tensor of counts over the selection of every step."""
    axes = list(range(1, counts.ndim + 1))
    vectors = [x for i in axes for x in (chosen[:, i - 1], [0, i])]
    return np.einsum(counts, axes, *vectors, [0], optimize="greedy")


def _audit(names: str):
    """Figures of one part, from its counts by combination of flags."""
    size = len(names)
    orders, letter, chosen = selections(size)

    def audit(table: pa.Table) -> pa.Table:
        cell = table["pattern"].to_numpy()
        tensor = {}
        for column in ("documents", "good", "toxic"):
            counts = np.bincount(cell, table[column].to_numpy(), 2**size).astype(np.int64)
            tensor[column] = counts.reshape((2,) * size)
        found = {name: contract(tensor["documents"], pick) for name, pick in chosen.items()}
        removed_by = np.bincount(letter, found["removed"], size).astype(np.int64)
        steps = len(letter)
        return pa.table(
            {
                "part": pa.array([table["part"][0].as_py()] * steps, pa.string()),
                "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], size),
                "step": pa.array(np.tile(np.arange(1, size + 1), factorial(size)), pa.int32()),
                "kept": found["kept"],
                "removed": found["removed"],
                "redundant": found["failing"] - found["removed"],
                "unique_fails": found["unique_fails"],
                "good_lost": contract(tensor["good"], chosen["removed"]),
                "toxic_lost": contract(tensor["toxic"], chosen["removed"]),
                "shapley": removed_by[letter],
            }
        )

    return audit


def audit_filters(flagged: DataFrame, names: str) -> DataFrame:
    """Figures for every order in which the filters could run, in every ``part`` of ``flagged``.

    ``flagged`` has a boolean column for each letter of ``names`` (true: the document
    fails that filter), a ``part``, and booleans ``good`` and ``toxic``; null counts as
    false. One row for each part, order and step, with the number of documents that are
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail it, but went earlier),
    ``unique_fails`` (fail this filter only), ``good_lost`` and ``toxic_lost`` (of those
    removed), and ``shapley``: all that the step's filter removes, summed over all orders.
    An empty table has no parts and gives no rows.
    """
    bits = [F.coalesce(F.col(n), F.lit(False)).cast("int") * 2 ** (len(names) - 1 - i) for i, n in enumerate(names)]
    pattern = sum(bits[1:], bits[0]).alias("pattern")
    counts = flagged.groupBy("part", pattern).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    figures = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInArrow(_audit(names), f"part string, filter_order string, step int, {figures}")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` of five quality filters over whole texts, by language.

    A: under 100 words. B: under 80% of the words are distinct. C: over 10% of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``. E: the same text occurs
    under a smaller id. A null text counts as empty, a null language as ``''``.
    ``labels`` tell which documents are good (``quality`` = 1) or toxic; if an id has
    several labels, one of them is enough. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"),
        *(fails.alias(name) for name, fails in failures(text).items()),
    )
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(with_copies_flagged(rows, "content", "E").join(known, "doc_id", "left"), "ABCDE")
