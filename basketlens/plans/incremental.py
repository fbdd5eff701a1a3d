"""Run-after-run loading of newly arrived workbooks into the clean and quarantine tables.

Each run loads every file received up to its cut time that no earlier run
planned, as one batch. A batch is made durable in three steps, all under one
state folder:

1. plan: the batch's file list is written to ``plans/batch_id=N``;
2. data: its clean lines go to ``clean/batch_id=N/attempt=A`` and its
   rejected lines to ``quarantine/batch_id=N/attempt=A``, a new attempt
   folder each time;
3. commit: a record of (N, A) is written to ``commits``.

A run that stops anywhere leaves at most one planned batch without a commit;
the next run first re-does exactly that batch (same files, new attempt), so
no file is loaded twice and none is skipped. Readers only see the committed
attempt of each batch, and nothing is ever deleted. Batches follow
received_at order; lines keep their source file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from basketlens.functions.parsing import timestamp_ntz_literal
from basketlens.operators.cleaning import CLEAN_TRANSACTIONS_SQL, clean_transactions, rejected_lines


_PLANS = "source_file string, received_at timestamp_ntz, batch_id int, attempt string"
_COMMITS = "committed boolean, batch_id int, attempt string"


def _batches(spark: SparkSession, folder: str, schema: str) -> DataFrame | None:
    """The batches recorded in ``folder``, or None before the first run; damaged files raise when read."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _lines_of(raw: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of ``files``. Their range of load times reaches the reader, which skips all other loads.

    The range is that of the lines themselves, whatever time the file list gives;
    two columns are read to find it.
    """
    lines = raw.join(files.select("source_file"), "source_file", "left_semi")
    first, last, undated = lines.agg(F.min("loaded_at"), F.max("loaded_at"), F.count_if(F.col("loaded_at").isNull())).first()
    if undated or first is None:
        return lines
    return lines.where(F.col("loaded_at").between(timestamp_ntz_literal(first), timestamp_ntz_literal(last)))


def _write_batch(raw: DataFrame, files: DataFrame, state: str, batch_id: int) -> str:
    """Clean and rejected lines of the batch's files, written to a new attempt folder; returns the attempt."""
    attempt = "a" + uuid.uuid4().hex
    where = f"batch_id={batch_id}/attempt={attempt}"
    lines = _lines_of(raw, files)
    clean_transactions(lines, keep=("source_file",)).write.mode("errorifexists").parquet(f"{state}/clean/{where}")
    rejected_lines(lines).write.mode("errorifexists").parquet(f"{state}/quarantine/{where}")
    return attempt


def ingest_run(raw: DataFrame, manifest: DataFrame, state: str, cut=None) -> int | None:
    """One run: finish a stopped batch if there is one, then load the files received up to ``cut``.

    ``manifest`` lists delivered files (source_file, received_at). Returns the id of
    the batch loaded by this run, or None when nothing new had arrived.
    """
    spark = raw.sparkSession
    state = state.rstrip("/")
    plans = _batches(spark, f"{state}/plans", _PLANS)
    commits = _batches(spark, f"{state}/commits", _COMMITS)
    next_id = 0
    if plans is not None:
        done = set() if commits is None else {r[0] for r in commits.select("batch_id").distinct().collect()}
        planned = sorted(r[0] for r in plans.select("batch_id").distinct().collect())
        for batch_id in planned:
            if batch_id not in done:
                files = plans.where(F.col("batch_id") == batch_id)
                _commit(spark, state, batch_id, _write_batch(raw, files, state, batch_id))
        next_id = (planned[-1] + 1) if planned else 0
    pending = manifest if cut is None else manifest.where(F.col("received_at") <= timestamp_ntz_literal(cut))
    if plans is not None:
        pending = pending.join(plans.select("source_file"), "source_file", "left_anti")
    pending = pending.select("source_file", "received_at")
    if pending.isEmpty():
        return None
    plan_path = f"{state}/plans/batch_id={next_id}/attempt=a{uuid.uuid4().hex}"
    pending.write.mode("errorifexists").parquet(plan_path)
    files = spark.read.parquet(plan_path)
    _commit(spark, state, next_id, _write_batch(raw, files, state, next_id))
    return next_id


def _commit(spark: SparkSession, state: str, batch_id: int, attempt: str) -> None:
    record = spark.createDataFrame([(True,)], "committed boolean")
    record.write.mode("errorifexists").parquet(f"{state}/commits/batch_id={batch_id}/attempt={attempt}")


def _chosen_attempts(spark: SparkSession, state: str) -> DataFrame:
    commits = spark.read.parquet(f"{state.rstrip('/')}/commits")
    return commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def _committed(spark: SparkSession, state: str, table: str) -> DataFrame:
    data = spark.read.parquet(f"{state.rstrip('/')}/{table}")
    return data.join(_chosen_attempts(spark, state), ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def loaded_clean_lines(spark: SparkSession, state: str) -> DataFrame:
    """The clean table: clean lines of every committed batch, with their source file."""
    return _committed(spark, state, "clean")


def loaded_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """The quarantine table: rejected lines of every committed batch, with their reasons."""
    return _committed(spark, state, "quarantine")


def loaded_files(spark: SparkSession, state: str) -> DataFrame:
    """Files of every committed batch, with the batch that loaded them."""
    plans = spark.read.parquet(f"{state.rstrip('/')}/plans").drop("attempt")
    commits = _chosen_attempts(spark, state).select("batch_id")
    return plans.join(commits, "batch_id", "left_semi")


# Equivalent SQL (DuckDB): after a final run, the clean table equals the clean lines with their file.
INCREMENTAL_INGEST_SQL = CLEAN_TRANSACTIONS_SQL.replace(
    "AS TotalPrice\nFROM invoice_lines", "AS TotalPrice, source_file\nFROM invoice_lines"
)
