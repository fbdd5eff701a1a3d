"""Exact token counts without tokenizing most of the text.

Which vocabulary strings encode alone as exactly one token is proved once, by
encoding each of them. Pieces of a text that are such strings count as one token;
only the other distinct pieces go through the tokenizer's merges, once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.pieces import PieceEncoder, load_tokenizer
from basketlens.llm.text import Slice, SpanHashes, find_pieces, slices

#: Distinct pieces whose token counts a task remembers before it starts afresh.
MEMORY_PIECES = 1_000_000
CONTEXT_TOKENS = 1024
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def whole_tokens(definition: str) -> frozenset[bytes]:
    """UTF-8 strings of the vocabulary that encode alone as exactly one token."""
    tokenizer, encode = load_tokenizer(definition), PieceEncoder(definition).full
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    strings = [s for s in set(strings) if s and "�" not in s]
    return frozenset(s.encode() for s, ids in zip(strings, encode(strings), strict=True) if len(ids) == 1)


def _count(part: Slice, encode: PieceEncoder, whole: frozenset[bytes], known: dict[int, int]) -> np.ndarray:
    pieces = find_pieces(part, with_space=True)
    hashes, at, which = np.unique(
        SpanHashes(part.data)(pieces.start, pieces.end), return_index=True, return_inverse=True
    )
    raw, keys = part.data.tobytes(), hashes.tolist()
    rest, texts = [], []
    for key, low, high in zip(keys, pieces.start[at].tolist(), pieces.end[at].tolist(), strict=True):
        if key not in known:
            if (piece := raw[low:high]) in whole:
                known[key] = 1
            else:
                rest.append(key)
                texts.append(piece.decode())
    known.update(zip(rest, map(len, encode(texts)), strict=True))
    counts = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))[which]
    sums = np.concatenate([[0], np.cumsum(counts)])[pieces.first]
    total = np.diff(sums)
    for doc in encode.whole_texts(part):
        text = raw[part.offsets[doc] : part.offsets[doc + 1]].decode()
        total[doc] = len(encode.full([text])[0])
    if len(known) > MEMORY_PIECES:
        known.clear()
    return total


def token_count(text: Column, tokenizer_path: str | os.PathLike) -> Column:
    """Number of tokens of each whole text, as a bigint; 0 for a null or empty text.

    The tokenizer must split text by the byte-level letters/digits/symbols
    pattern. Its file is read here, once; tasks receive its content.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    whole = whole_tokens(definition)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode, known = PieceEncoder(definition), {}
        for texts in batches:
            counts = [_count(part, encode, whole, known) for part in slices(texts)]
            yield pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64), pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def token_count_report(docs: DataFrame, tokenizer_path: str | os.PathLike, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of ``limit`` tokens."""
    counted = docs.select("doc_id", "text").withColumn("n_tokens", token_count(F.col("text"), tokenizer_path))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
