"""Token ids of distinct text pieces, for tokenizers that split text into words before merging."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from basketlens.llm.text import NOT_SPACE, Slice, find_pieces, slices


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file; Spark's tasks supply the parallelism."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_alphabet() -> dict[int, int]:
    """Byte-level tokenizers write visible bytes as themselves and the others as U+0100 onwards."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: b for b in visible} | {b: 0x100 + i for i, b in enumerate(hidden)}


_ALPHABET = _byte_alphabet()
#: A word of Latin letters, perhaps after one space: no normalizer or split pattern changes its extent.
_PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _is_divided(token: dict) -> bool:
    """Whether an added token, such as ``</s>``, lies in several pieces or takes neighbours into account."""
    (part,) = slices(pa.array([token["content"]]))
    inside = len(find_pieces(part, with_space=False).start) > 1 or not NOT_SPACE[part.data].all()
    return inside or any(token.get(rule) for rule in ("single_word", "lstrip", "rstrip"))


class PieceEncoder:
    """Encodes pieces cut by ``text.find_pieces``: plain words straight by the merge model, others in full."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._merge = self._tokenizer.model.tokenize
        self._lower = '"Lowercase"' in definition
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        added = json.loads(definition).get("added_tokens") or []
        self._divided = [token["content"].encode() for token in added if _is_divided(token)]

    def whole_texts(self, part: Slice) -> np.ndarray:
        """Documents to encode in full, because pieces would not give their tokens."""
        raw, found = part.data.tobytes(), [wide_space(part)]
        if self._lower:
            raw = raw.lower()
        for token in self._divided:
            at, places = raw.find(token.lower() if self._lower else token), []
            while at >= 0:
                places.append(np.searchsorted(part.offsets, at, "right") - 1)
                at = raw.find(token.lower() if self._lower else token, int(part.offsets[places[-1] + 1]))
            found.append(np.array(places, np.int64))
        return np.unique(np.concatenate(found))

    def full(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, pieces: list[str]) -> list[list[int]]:
        ids: list = [None] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            if _PLAIN_WORD.fullmatch(piece):
                word = piece.lower() if self._lower else piece
                word = word.encode().decode("latin-1").translate(_ALPHABET)
                ids[i] = [token.id for token in self._merge(word)]
            else:
                rest.append(i)
        for i, found in zip(rest, self.full([pieces[i] for i in rest]), strict=True):
            ids[i] = found
        return ids


def wide_space(part: Slice) -> np.ndarray:
    """Documents with white space beyond ASCII, where pieces may depend on their neighbours."""
    data = np.append(part.data, np.zeros(2, np.uint8))
    lead = np.flatnonzero(np.isin(part.data, (0xC2, 0xE1, 0xE2, 0xE3)))
    one, two, three = data[lead].astype(np.int64), data[lead + 1].astype(np.int64), data[lead + 2]
    code = np.where(one == 0xC2, two, (one & 15) << 12 | (two & 63) << 6 | (three & 63))
    wide = np.isin(code, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    found = np.zeros(part.size, bool)
    found[np.searchsorted(part.offsets, lead[wide], "right") - 1] = True
    return np.flatnonzero(found)
