"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Tokenizer files are found in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import (
    decontamination,
    filter_audit,
    lattice_model,
    manifest,
    mixing,
    near_duplicates,
    near_vectors,
    passages,
    repetition,
    secret_scan,
    token_counts,
    token_files,
    toxicity,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how much of each."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontamination.contamination_report(docs, benchmark)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies and its number of links."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a subword lattice."""
    docs = read_table(spark, data_dir, "documents")
    return lattice_model.language_model_report(docs, tokenizer_file(lattice_model.DEFAULT_VOCABULARY))


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition in each document and whether it passes the quality rules."""
    return repetition.repetition_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return toxicity.toxicity_report(docs, labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document also has, word for word or with small edits."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place and checksum in files of equal-length token sequences."""
    docs = read_table(spark, data_dir, "documents")
    return token_files.token_file_report(docs, tokenizer_file(token_files.DEFAULT_TOKENIZER))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of each document."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.token_count_report(docs, tokenizer_file(token_counts.DEFAULT_TOKENIZER))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove by language, in every order in which they could run."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return filter_audit.filter_interactions(docs, labels)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash and proof of each document, checked against a copy with lost line breaks."""
    return manifest.tamper_report(read_table(spark, data_dir, "documents"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of each embedding among those of its label."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))
