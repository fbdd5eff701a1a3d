"""Prepare a training corpus from raw documents, one stored stage after another.

Each stage takes ``(spark, docs, data_dir)``, works on all that the stage before it
kept, and returns rows with the columns of ``documents``; the last returns a report
on the encoded files. ``data_dir`` holds ``documents``, ``labels`` and ``benchmark``.

In every stage a null text counts as empty, and an empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from basketlens.llm.jobs import read_table, tokenizer_file
from basketlens.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier fitted to the labels finds toxic; without labels of both kinds it keeps all
    or drops all, as they say. Repeated rows score alike."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of copies and near copies. Texts without words have no copies, and rows
    without an id stay."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; texts without words hold none."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target share. A null source is one of its own,
    and texts without words are left out."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token files and report each document's place in them. Repeated documents have a place each."""
    return token_files.token_file_report(docs, tokenizer_file(token_files.DEFAULT_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
