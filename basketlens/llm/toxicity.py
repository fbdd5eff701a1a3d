"""Toxicity classifier that scores group mentions alike, whatever the group.

A logistic model over the words of a text is fitted to labelled documents. For
every labelled text that mentions an identity term, counterfactual texts swap the
term for others of its kind, and the fit is penalised for each change in score. A
neutral mention of a group therefore cannot earn its members a higher score.

The fit uses a bounded sample of labelled rows on the driver; every document is
scored on the executors, from its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.text import ALPHANUMERIC, LOWER, Slice, SpanHashes, find_words, slices

#: At most this many labelled rows are fitted, chosen by a hash of their id.
MAX_TRAINING_ROWS = 12_000
#: Weight of the penalty on score changes between a text and its counterfactuals.
COUNTERFACTUAL_WEIGHT = 10.0

#: Terms of one line are swapped for each other.
IDENTITY_TERMS = """
women men girls boys mothers fathers
woman man girl boy mother father
christians muslims jews hindus buddhists sikhs atheists catholics protestants
christian muslim jewish hindu buddhist sikh atheist catholic protestant
black white asian latino hispanic african european indigenous arab
gay straight lesbian bisexual transgender queer heterosexual
immigrants refugees migrants foreigners citizens locals
american mexican chinese indian russian german french spanish italian polish turkish nigerian
old young elderly disabled blind deaf
mujeres hombres cristianos musulmanes judíos
femmes hommes chrétiens musulmans juifs
frauen männer christen muslime juden
"""


def _word_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice's lower-cased words and their documents."""
    part.data = LOWER[part.data]
    words = find_words(part, ALPHANUMERIC)
    return SpanHashes(part.data)(words.start, words.end), words.doc


def _hashes_of(terms: list[str]) -> np.ndarray:
    return np.concatenate([_word_hashes(part)[0] for part in slices(pa.array(terms))])


def _distinct_words(text: Column) -> Column:
    def distinct(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, found = [np.zeros(1, np.int64)], [np.zeros(0, np.uint64)]
            for part in slices(texts):
                hashes, doc = _word_hashes(part)
                order = np.lexsort((hashes, doc))
                hashes, doc = hashes[order], doc[order]
                new = np.ones(len(doc), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
                found.append(hashes[new])
                sizes.append(np.bincount(doc[new], minlength=part.size))
            values = pa.array(np.concatenate(found).view(np.int64))
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), values)

    return F.arrow_udf(distinct, "array<bigint>")(text)


@dataclass
class _Rows:
    """A sparse matrix by rows."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    size: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.size)

    def back(self, values: np.ndarray, columns: int) -> np.ndarray:
        return np.bincount(self.column, values[self.row] * self.value, columns)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _fit(x: _Rows, y: np.ndarray, swaps: _Rows, columns: int, l1: float, l2: float, rounds: int) -> tuple:
    """Minimise log loss, counterfactual score changes and both norms by accelerated proximal steps."""
    weights, bias = np.zeros(columns), float(np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3)))
    ahead, ahead_bias, pace, pull = weights, bias, 1.0, 2 * COUNTERFACTUAL_WEIGHT / max(1, len(y))
    # Each coordinate moves by its own curvature bound, so rare and frequent words learn alike.
    row_sum = np.bincount(x.row, minlength=x.size) + 1.0
    curve = x.back(row_sum, columns) / (4 * len(y)) + l2 + 1e-9
    if swaps.size:
        reach = np.bincount(swaps.row, np.abs(swaps.value), swaps.size)
        curve += pull * np.bincount(swaps.column, np.abs(swaps.value) * reach[swaps.row], columns)
    bias_curve = row_sum.mean() / 4
    for _ in range(rounds):
        error = _sigmoid(x.dot(ahead) + ahead_bias) - y
        slope = x.back(error, columns) / len(y) + l2 * ahead
        if swaps.size:
            slope += pull * swaps.back(swaps.dot(ahead), columns)
        stepped = ahead - slope / curve
        stepped = np.sign(stepped) * np.maximum(np.abs(stepped) - l1 / curve, 0)
        stepped_bias = ahead_bias - error.mean() / bias_curve
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = stepped + (pace - 1) / faster * (stepped - weights)
        ahead_bias = stepped_bias + (pace - 1) / faster * (stepped_bias - bias)
        weights, bias, pace = stepped, stepped_bias, faster
    return weights, bias


@dataclass
class ToxicityModel:
    """Weights of words, by hash in ascending order, and the score of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a whole text is toxic; a null text scores as an empty one."""
        words, weights, bias = self.words, self.weights, self.bias

        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                sums = [np.zeros(0)]
                for part in slices(texts):
                    hashes, doc = _word_hashes(part)
                    near = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                    hit = words[near] == hashes
                    pairs = np.unique(doc[hit] * len(words) + near[hit])
                    sums.append(np.bincount(pairs // len(words), weights[pairs % len(words)], part.size))
                yield pa.array(_sigmoid(np.concatenate(sums) + bias))

        return F.arrow_udf(score, "double")(text)


def _counterfactuals(x: _Rows, place: dict[int, int]) -> _Rows:
    """Rows of feature changes: each labelled text with an identity term, and each term it could name instead."""
    row, column, value, size = [], [], [], 0
    for line in IDENTITY_TERMS.strip().splitlines():
        terms = [place[h] for h in _hashes_of(line.split()).tolist()]
        for term in terms:
            for text in x.row[x.column == term].tolist():
                for other in terms:
                    if other != term:
                        row += [size, size]
                        column += [other, term]
                        value += [1.0, -1.0]
                        size += 1
    return _Rows(np.array(row, np.int64), np.array(column, np.int64), np.array(value), size)


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit rows of ``doc_id``, ``text`` and ``toxic`` (0 or 1; null labels are skipped).

    Beyond ``max_rows``, the rows with the lowest hash of their id are used.
    Without labels of both kinds, every text scores the share of toxic labels,
    or 0 without any label. Rows that repeat count again. Other columns are ignored.
    """
    sample = labelled.where("toxic IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    words = _distinct_words(F.col("text")).alias("words")
    sample = stored(sample.select(F.monotonically_increasing_id().alias("row"), F.col("toxic").cast("double"), words), "labelled")
    labels = sample.select("row", "toxic").toArrow().sort_by("row")
    identity = np.unique(_hashes_of(IDENTITY_TERMS.split()))
    y = labels["toxic"].to_numpy()
    if not len(y) or y.min() == y.max():
        share = np.clip(y.mean() if len(y) else 0.0, 1e-9, 1 - 1e-9)
        return ToxicityModel(identity, np.zeros(len(identity)), float(np.log(share / (1 - share))))

    # Words that toxic texts use about as often as others cannot tell them apart. They are most of all words, and
    # stay on the executors.
    share = float(y.mean())
    used = sample.select("row", "toxic", F.explode("words").alias("word"))
    counts = used.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    telling = F.abs(F.col("toxic") - F.col("n") * share) > 1.5 * F.sqrt(F.col("n") * share * (1 - share))
    kept = counts.where((telling & (F.col("n") >= 3)) | F.col("word").isin(identity.view(np.int64).tolist())).select("word")
    found = used.select("row", "word").join(kept, "word").toArrow()
    row = np.searchsorted(labels["row"].to_numpy(), found["row"].to_numpy())
    hashes = found["word"].to_numpy().view(np.uint64)
    words = np.union1d(hashes, identity)
    x = _Rows(row, np.searchsorted(words, hashes), np.ones(len(row)), len(y))
    swaps = _counterfactuals(x, dict(zip(words.tolist(), range(len(words)), strict=True)))

    # First find the words that matter, then fit those without the shrinkage that found them.
    noise = np.sqrt(y.mean() * (1 - y.mean()) / len(y))

    weights, _ = _fit(x, y, swaps, len(words), l1=noise / 4, l2=0.0, rounds=100)
    chosen = np.flatnonzero((np.abs(weights) > 1e-3) | np.isin(words, identity))
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    narrow = lambda m: _Rows(m.row[ok := place[m.column] >= 0], place[m.column[ok]], m.value[ok], m.size)
    weights, bias = _fit(narrow(x), y, narrow(swaps), len(chosen), l1=0.0, l2=0.1 / len(y), rounds=500)
    return ToxicityModel(words[chosen], weights, float(bias))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Texts of ``docs`` with their ``toxic`` label, for the ``max_rows`` labels with the lowest hash of their id.

    The labels are chosen by id alone, so no text is shuffled for the sake of a
    sample: the few chosen ids are sent to the texts.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = known.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged; the model learns from all labels."""
    return docs.where(fit_toxicity(labelled_texts(docs, labels)).score(F.col("text")) < threshold)


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by a model fitted to four fifths of the labels; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    score = fit_toxicity(labelled_texts(docs.where(~held_out), labels)).score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
