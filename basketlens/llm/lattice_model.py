"""Score texts by a subword lattice: the probability of a text over all its segmentations.

The pieces are those of an existing vocabulary file; how often each is used comes
from the training documents. A word's probability sums over every way to cut it into
pieces, by a forward recursion in log space. Words are independent given the model,
so each distinct word is scored once, however often it occurs.

Documents are written once as numbered words with a dictionary for every few thousand
of them. Only those dictionaries are shuffled: to count words over the whole corpus,
and to bring each word's count and probability back to the documents that use it.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.text import LOWER, NOT_SPACE, Slice, SpanHashes, find_words, slices

#: Text that shares one dictionary. Larger dictionaries repeat fewer words but need more memory.
CHUNK_BYTES = 32 << 20
#: Added to each piece's count, so that unseen pieces keep a small probability.
PIECE_PRIOR = 0.5
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | os.PathLike) -> dict[bytes, int]:
    """Pieces and their ids from a file of base64 pieces and ranks."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def _first_and_number(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each distinct value is, and each value's number among them.

    Like ``np.unique``, with half the memory.
    """
    order = np.argsort(values).astype(np.int32)
    new = np.ones(len(values), bool)
    values = values[order]
    np.not_equal(values[1:], values[:-1], out=new[1:])
    del values
    number = np.empty(len(new), np.int32)
    number[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], number


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of documents: its distinct words and its documents as word numbers."""
    task, made = TaskContext.get().partitionId(), 0
    for batch in batches:
        parts = list(slices(batch.column("text")))
        while parts:
            count = 1 + int(np.searchsorted(np.cumsum([len(p.data) for p in parts[1:]]), CHUNK_BYTES))
            chunk, parts = parts[:count], parts[count:]
            low, high = chunk[0].first, chunk[-1].first + chunk[-1].size
            training = ~batch.column("held_out").slice(low, high - low).to_numpy(zero_copy_only=False).astype(bool)
            hashes, starts, ends, sizes, raw = [], [], [], [], []
            base = 0
            for part in chunk:
                part = Slice(part.first, LOWER[part.data], part.offsets)
                words = find_words(part, NOT_SPACE)
                hashes.append(SpanHashes(part.data)(words.start, words.end))
                starts.append((words.start + base).astype(np.int32))
                ends.append((words.end + base).astype(np.int32))
                sizes.append(np.diff(words.first))
                raw.append(part.data.tobytes())
                base += len(part.data)
            sizes, hashes = np.concatenate(sizes), np.concatenate(hashes)
            at, number = _first_and_number(hashes)
            del hashes  # as large as the text or larger, like all that has an entry for each word
            start, end = np.concatenate(starts)[at].tolist(), np.concatenate(ends)[at].tolist()
            del starts, ends
            text = b"".join(raw)
            del raw
            words = pa.array([text[a:b] for a, b in zip(start, end, strict=True)], pa.binary()).cast(pa.string())
            del text
            uses = np.bincount(number[np.repeat(training, sizes)], minlength=len(at)).astype(np.int64)
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            columns = {
                "chunk": pa.array([f"{task}-{made}"]),
                "words": one(words),
                "uses": one(pa.array(uses)),
                "ids": one(batch.column("doc_id").slice(low, high - low)),
                "held_out": one(pa.array(~training)),
                "sizes": one(pa.array(sizes, pa.int32())),
                "numbers": one(pa.array(number, pa.int32())),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
            made += 1


def _count_pieces(vocabulary: dict[bytes, int]):
    """How often the tokenizer's own segmentation of the words uses each piece."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        totals = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for batch in batches:
            ids = [encoding.encode_ordinary(" " + word) for word in batch.column("word").to_pylist()]
            uses = np.repeat(batch.column("uses").to_numpy(), list(map(len, ids)))
            totals += np.bincount([i for word in ids for i in word], uses, len(totals)).astype(np.int64)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["piece", "uses"])

    return count


def word_log_probability(word: bytes, scores: dict[bytes, float | None]) -> float:
    """Natural log of a word's probability over all segmentations into pieces of ``scores``.

    ``scores`` also has every prefix of a piece, with None where it is no piece
    itself, so the search for pieces at a position stops as early as it can.
    """
    arriving: list[list[float]] = [[] for _ in range(len(word) + 1)]
    arriving[0].append(0.0)
    total = -math.inf
    for start, terms in enumerate(arriving):
        if not terms:
            continue
        total = max(terms)
        if len(terms) > 1:
            total += math.log(sum([math.exp(t - total) for t in terms]))
        for end in range(start + 1, len(word) + 1):
            piece = word[start:end]
            if piece not in scores:
                break
            if (score := scores[piece]) is not None:
                arriving[end].append(total + score)
    return total if arriving[-1] else -math.inf


def _with_prefixes(scores: dict[bytes, float]) -> dict[bytes, float | None]:
    prefixes: dict[bytes, float | None] = {piece[:i]: None for piece in scores for i in range(1, len(piece))}
    return prefixes | scores


def _score_words(scores: dict[bytes, float]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _with_prefixes(scores)
        for batch in batches:
            words = batch.column("word")
            logs = [word_log_probability(b" " + w, table) for w in words.cast(pa.binary()).to_pylist()]
            columns = [words, batch.column("uses"), pa.array(logs, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "uses", "log_probability"])

    return score


def score_texts(docs: DataFrame, vocabulary_path: str | os.PathLike) -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out`` and score all rows.

    ``docs`` has ``doc_id``, ``text`` and a boolean ``held_out`` (null: false).
    The result has one row for each, with ``held_out`` and

    - ``n_tokens``: words between ASCII white space, and one end; ``n_known``: those in the training rows;
    - ``train_tokens``: tokens of all training rows;
    - ``base_score``: log10 probability under add-one smoothed word counts;
    - ``score``: log10 probability under the subword lattice.

    A-Z count as lower case. A null or empty text is an end alone. Without
    training rows, all pieces are equally likely.
    """
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    schema = (
        f"chunk: string, words: array<string>, uses: array<bigint>, ids: array<{kind}>, "
        "held_out: array<boolean>, sizes: array<int>, numbers: array<int>"
    )
    chunks = stored(rows.mapInArrow(_number_words, schema), "numbered-words")
    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "uses")).alias("number", "entry"))
    entries = entries.select("chunk", "number", F.col("entry.words").alias("word"), F.col("entry.uses").alias("uses"))
    words = stored(entries.groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts")

    known = F.count(F.when(F.col("uses") > 0, 1))
    total, distinct = words.agg(F.coalesce(F.sum("uses"), F.lit(0)), known).first()
    ends = chunks.select(F.size(F.filter("held_out", lambda h: ~h)).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    total, distinct = total + ends, distinct + (ends > 0)

    # Both tables have at most one entry for each piece of the vocabulary file.
    vocabulary = read_vocabulary(vocabulary_path)
    counted = words.where("uses > 0").mapInArrow(_count_pieces(vocabulary), "piece: bigint, uses: bigint")
    uses = {r.piece: r.uses for r in counted.groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}
    mass = math.log(sum(uses.values()) + ends + PIECE_PRIOR * (len(vocabulary) + 1))
    scores = {piece: math.log(uses.get(i, 0) + PIECE_PRIOR) - mass for piece, i in vocabulary.items()}
    end_score = math.log(ends + PIECE_PRIOR) - mass
    scored = words.mapInArrow(_score_words(scores), "word: string, uses: bigint, log_probability: double")

    def score_chunk(chunk: pa.Table, found: pa.Table) -> pa.Table:
        column = lambda name: chunk[name].combine_chunks().flatten()
        order = np.argsort(found["number"].to_numpy())
        count, log = found["uses"].to_numpy()[order], found["log_probability"].to_numpy()[order]
        sizes, numbers = column("sizes").to_numpy(), column("numbers").to_numpy()
        cuts = np.concatenate([[0], np.cumsum(sizes)])
        numbers = np.append(numbers, np.int32(len(count)))  # a last entry, so that empty texts at the end have a place

        def summed(by_word: np.ndarray, end: float) -> np.ndarray:
            values = np.append(by_word, 0)[numbers]
            sums = np.add.reduceat(values, cuts[:-1]) if len(sizes) else np.zeros(0)
            return np.where(sizes > 0, sums, 0) + end

        floor = math.log10(total + distinct + 1)
        known_count = summed((count > 0).astype(np.int64), int(ends > 0))
        base = summed(np.log10(count + 1) - floor, math.log10(ends + 1) - floor)
        columns = {
            "doc_id": column("ids"),
            "held_out": column("held_out"),
            "n_tokens": pa.array(sizes.astype(np.int64) + 1),
            "n_known": pa.array(known_count.astype(np.int64)),
            "train_tokens": pa.array(np.full(len(sizes), total, np.int64)),
            "base_score": pa.array(base),
            "score": pa.array(summed(log, end_score) / math.log(10)),
        }
        return pa.table(columns)

    found = entries.drop("uses").join(scored, "word").drop("word")
    documents = chunks.select(F.col("chunk").alias("of"), "ids", "held_out", "sizes", "numbers")
    return (
        documents.groupBy("of")
        .cogroup(found.groupBy("chunk"))
        .applyInArrow(
            score_chunk,
            f"doc_id: {kind}, held_out: boolean, n_tokens: bigint, n_known: bigint, train_tokens: bigint, "
            "base_score: double, score: double",
        )
    )


def language_model_report(docs: DataFrame, vocabulary_path: str | os.PathLike) -> DataFrame:
    """Score every document; one seventh of them, chosen by id, are held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(docs.select("doc_id", "text", held_out.alias("held_out")), vocabulary_path)
