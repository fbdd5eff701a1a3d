import os

import pytest

#: Texts made up for the tests: null, empty, odd white space, contractions, special tokens, one very long word.
ODD_TEXTS = [
    None, "", " ", "\n\n x", "a  b \n c", "it's we'll 's don't", "<|endoftext|> x<|endoftext|>y <|endo", "a|b|c ''",
    "x \n y　 z", "é café, naïve. 日本語、 €5", "1,2 3.4 $$$ a***", "w" * 30000,
    "same line here\nsame line here\nother", "The same words in the same words in the same words", "The same words in the same words in the same words",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, ties, repeats and extra columns whose names clash with those the operators use."""
    rows = [(i, t, "s" if i % 3 else None, i, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, matches string").cache()


@pytest.fixture(scope="session")
def corpus(spark):
    """The smallest stored documents, labels and benchmark."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels", "benchmark")}


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
