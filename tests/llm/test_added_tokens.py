import json
import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.token_counts import token_count
from basketlens.llm.token_files import read_sequence, write_token_files

TEXTS = ["some</s>text </s> and </s", "</s>", "a </S> b", "no such token", "two words", "x</s></s>y", None]


def with_added_tokens(tokenizers, scratch, name):
    """A tokenizer file with two more special tokens made up for the test, and its ids of all texts."""
    with open(os.path.join(tokenizers, name), encoding="utf-8") as file:
        definition = json.load(file)
    for content in ("</s>", "two words"):
        token = dict(definition["added_tokens"][0], content=content, id=60000 + len(content))
        definition["added_tokens"].append(token)
    path = os.path.join(scratch, name)
    with open(path, "w", encoding="utf-8") as file:
        json.dump(definition, file)
    library = Tokenizer.from_file(path)
    return path, [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)


def test_counts_are_those_of_the_library(docs, tokenizers, scratch):
    path, ids = with_added_tokens(tokenizers, scratch, "byte_bpe_50k.json")
    got = {r.doc_id: r.n for r in docs.select("doc_id", token_count(F.col("text"), path).alias("n")).collect()}
    assert got == {i: len(x) for i, x in enumerate(ids)}


def test_sequences_read_back_hold_the_ids_of_the_library(docs, tokenizers, scratch):
    path, ids = with_added_tokens(tokenizers, scratch, "word_bpe_49k.json")
    folder = os.path.join(scratch, "files")
    (part,) = write_token_files(docs, folder, path, length=4).collect()
    stream = [i for x in ids for i in (*x, 2)]
    for number in range(-(-len(stream) // 4)):
        assert read_sequence(os.path.join(folder, f"{part.name}.tokens.arrow"), number).tolist() == stream[4 * number : 4 * number + 4]
