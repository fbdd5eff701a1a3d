"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

The measures come from rolling hashes of several n-gram lengths over numpy
arrays of whole texts. Every task works on its own documents, so nothing is
shuffled and the largest thing held is a slice of a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.text import (
    FIRST_BYTE,
    NOT_SPACE,
    Slice,
    SpanHashes,
    covered,
    find_words,
    mix,
    per_document,
    repeats,
    slices,
    window_hashes,
)

#: Largest share of a text's characters that repeated n-grams may cover, by n.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters that repeated lines may hold.
LINE_LIMIT = 0.20
#: Texts below this many words fail, as do texts with more than half their words in repeated 3-grams.
MIN_WORDS = 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words"]


def _measure(part: Slice, lengths: list[int]) -> dict[str, np.ndarray]:
    words = find_words(part, NOT_SPACE)
    spans = SpanHashes(part.data)
    hashes = spans(words.start, words.end)
    salt = mix(np.arange(1, part.size + 1, dtype=np.uint64))
    characters = np.zeros(len(part.data) + 1, np.int64)
    np.cumsum(FIRST_BYTE[part.data], out=characters[1:])
    word_chars = characters[words.end] - characters[words.start]

    # Lines end at a line feed or at the end of their document.
    feeds = np.flatnonzero(part.data == 0x0A)
    ends = np.unique(np.concatenate([feeds, part.offsets[1:]]))
    begins = np.unique(np.concatenate([part.offsets[:-1], feeds + 1]))
    line_start = begins[begins < len(part.data)]
    line_end = ends[np.searchsorted(ends, line_start, "right")]  # lines without a word are dropped below
    line_words = np.searchsorted(words.start, np.append(line_start, len(part.data)))
    has_word = np.diff(line_words) > 0
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_doc = np.searchsorted(part.offsets, line_start, "right") - 1
    line_chars = per_document(word_chars, line_words)[has_word]
    _, later = repeats(spans(line_start, line_end) ^ salt[line_doc])
    sums = lambda doc, values: np.bincount(doc, values, part.size).astype(np.int64)

    found = {
        "n_words": np.diff(words.first),
        "word_chars": per_document(word_chars, words.first),
        "n_symbols": per_document(_SYMBOLS[part.data], part.offsets),
        "n_dup_lines": sums(line_doc[later], np.ones(later.sum())),
        "dup_line_chars": sums(line_doc[later], line_chars[later]),
    }
    # A longer n-gram can only repeat where the shorter one at its start does.
    candidate = np.ones(len(hashes), bool)
    for n in [3, *lengths]:
        at, rolled = window_hashes(words, hashes, n)
        keep = candidate[at]
        at, rolled = at[keep], rolled[keep]
        again, _ = repeats(rolled ^ salt[words.doc[at]])
        at = at[again]
        candidate = np.zeros(len(hashes), bool)
        candidate[at] = True
        hit = covered(at, n, len(hashes))
        if n == 3:
            found["n_repeat_words"] = per_document(hit, words.first)
        if n in lengths:
            found[f"chars_{n}"] = per_document(word_chars * hit, words.first)
    return found


def repetition(text: Column, lengths: tuple[int, ...] = tuple(NGRAM_LIMITS)) -> Column:
    """Measures of one text as a struct of longs; all are 0 for a null or empty text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` and
    ``dup_line_chars`` lines with a word that equal an earlier line and the
    characters of their words, ``n_repeat_words`` words inside 3-word runs that
    occur twice or more, and ``chars_N`` the characters inside repeated N-grams
    (the first occurrence included), for each N of ``lengths``.
    """
    ordered = sorted(lengths)
    if any(n < 3 for n in ordered):
        raise ValueError("n-gram lengths start at 3")
    names = [*_COUNTS, *(f"chars_{n}" for n in ordered)]

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_measure(part, ordered) for part in slices(texts)]
            columns = [np.concatenate([p[n] for p in parts]) if parts else np.zeros(0, np.int64) for n in names]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    kind = ", ".join(f"{n}: bigint" for n in names)
    return F.arrow_udf(measure, f"struct<{kind}>")(text)


def quality_verdicts(docs: DataFrame, ngram_limits: dict[int, float] = NGRAM_LIMITS) -> DataFrame:
    """Each row of ``docs`` with ``measures``, ``base_failed`` and ``kept`` added.

    ``base_failed`` marks texts that are short or mostly repeated 3-grams.
    ``kept`` is false for those and for texts whose repeated n-grams or lines
    hold more than their share of the characters. Repeated rows are judged
    alike; columns of these names in ``docs`` are replaced.
    """
    m = F.col("measures")
    ratio = lambda name: m[name] / F.greatest(m["word_chars"], F.lit(1))
    repetitive = ratio("dup_line_chars") > LINE_LIMIT
    for n, limit in ngram_limits.items():
        repetitive |= ratio(f"chars_{n}") > limit
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return (
        docs.withColumn("measures", repetition(F.col("text"), tuple(ngram_limits)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & ~repetitive)
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """The verdict and its main counts for each document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    more = ["dup_line_chars", *(f"chars_{n}" for n in NGRAM_LIMITS)]
    judged = quality_verdicts(docs.select("doc_id", "text"))
    field = lambda n: F.col("measures")[n].alias(n)
    return judged.select("doc_id", *map(field, counts), "base_failed", "kept", *map(field, more))
