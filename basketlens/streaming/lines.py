"""Structured Streaming over arriving raw lines.

Raw lines arrive as files (one or more per delivered workbook) in a landing
folder. The streams here clean them and keep running aggregates with
exactly-once results across restarts:

* clean lines go to an append-only Parquet file sink, whose commit log makes
  each micro-batch visible exactly once;
* aggregates keep their state in the checkpoint's state store and, in update
  mode, write only the keys a micro-batch changed to a changelog. Each write
  of batch N goes to a new attempt folder and is then recorded as committed;
  readers take one committed attempt per batch, so a replayed batch is never
  counted twice. The current value of a key is its row from the highest batch.
  :func:`compact_changelog` reduces a changelog to those rows.

State is kept at invoice grain ((customer, invoice) or (month, invoice,
customer)), never as one growing collection per customer, so a customer with
a large share of all lines is spread over many state keys. No watermark drops
rows: a line is counted in its invoice month however late it arrives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketlens.functions.money import money_units, units_to_money
from basketlens.operators import quality
from basketlens.operators.cleaning import (
    CLEAN_TRANSACTIONS_SQL,
    clean_transactions,
    typed_lines,
)
from basketlens.operators.reports import invoice_month
from basketlens.operators.rfm import days_between
from basketlens.schemas import RAW_LINE_SCHEMA
from basketlens.sources.tables import file_system


def raw_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw lines from Parquet files arriving under ``path``, oldest file first."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# Batches and attempts that this program has written since it started, for each changelog.
_written: dict[str, list[tuple[int, str]]] = {}
# Attempts of stream batches and of compactions; readers take a batch's last one in this order.
_BATCH, _COMPACTED = "a", "c"


def _write_attempt(rows: DataFrame, path: str, batch_id: int, kind: str) -> tuple[int, str]:
    """Store ``rows`` as a new attempt of a batch, then record it as committed."""
    attempt = kind + uuid.uuid4().hex
    _written.setdefault(path, []).append((batch_id, attempt))
    where = f"batch_id={batch_id}/attempt={attempt}"
    rows.write.mode("errorifexists").parquet(f"{path}/data/{where}")
    marker = rows.sparkSession.createDataFrame([(True,)], "committed boolean")
    marker.write.mode("errorifexists").parquet(f"{path}/commits/{where}")
    return batch_id, attempt


class ChangelogSink:
    """``foreachBatch`` target keeping each micro-batch's updated rows in a changelog.

    Rows go to ``<path>/data/batch_id=N/attempt=A`` and, once written, a
    record goes to ``<path>/commits/batch_id=N/attempt=A``. A batch replayed
    after a failure writes a new attempt; readers use one committed attempt.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch, self.path, batch_id, _BATCH)


def committed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Changelog rows of one committed attempt per batch (the last attempt recorded)."""
    data = spark.read.parquet(f"{path.rstrip('/')}/data")
    commits = spark.read.parquet(f"{path.rstrip('/')}/commits")
    chosen = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return data.join(chosen, ["batch_id", "attempt"], "left_semi")


def latest_rows(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key in a changelog: its row from the highest batch."""
    return _latest(committed_rows(spark, path), keys, values)


def _latest(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    grouped = log.groupBy(*keys) if keys else log
    return grouped.agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_changelog(spark: SparkSession, path: str, keys: list[str]) -> int:
    """Reduce a changelog to the latest row of each key; returns how many older attempts were deleted.

    The rows become one more attempt of the last batch, which readers prefer
    to the batch's own; only then are the older attempts deleted. A stop at
    any point, or a replay of the last batch, leaves every key's value as it
    was. Attempts written by earlier runs of the program stay in storage, where
    they change no result. Queries that still read the changelog must have ended.
    """
    path = path.rstrip("/")
    last = spark.read.parquet(f"{path}/commits").agg(F.max(F.struct("batch_id", "attempt")).alias("last")).first()["last"]
    last = tuple(last)
    if not last[1].startswith(_COMPACTED):
        log = committed_rows(spark, path).where(F.col("batch_id") <= last[0])
        values = [c for c in log.columns if c not in (*keys, "batch_id", "attempt")]
        last = _write_attempt(_latest(log, keys, values), path, last[0], _COMPACTED)
    old = [made for made in _written.get(path, []) if made < last]
    for batch_id, attempt in old:
        for part in ("commits", "data"):
            files, folder = file_system(spark, f"{path}/{part}/batch_id={batch_id}/attempt={attempt}")
            files.delete(folder, True)
        _written[path].remove((batch_id, attempt))
    return len(old)


def superseded_updates(spark: SparkSession, path: str, keys: list[str]) -> int:
    """How many stored updates of a changelog a later update of the same key replaces."""
    stored = spark.read.parquet(f"{path.rstrip('/')}/data")
    return stored.count() - stored.select(*keys).distinct().count()


# Clean lines


def clean_line_stream(raw: DataFrame) -> DataFrame:
    """Each raw line cleaned on its own, with its source file and load time."""
    return clean_transactions(raw, keep=("source_file", "loaded_at"))


def start_clean_lines(raw: DataFrame, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append clean lines to the Parquet folder ``sink``, exactly once per line."""
    writer = clean_line_stream(raw).writeStream.format("parquet").option("path", sink).outputMode("append")
    return _start(writer, checkpoint, once)


def read_clean_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The committed clean lines of a sink written by :func:`start_clean_lines`."""
    return spark.read.parquet(sink)


# Per-customer recency, frequency and spend

RFM_KEYS = ["CustomerID", "InvoiceNo"]


def start_rfm_state(raw: DataFrame, changelog: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep spend and last purchase per (customer, invoice) up to date as lines arrive."""
    tx = clean_transactions(raw)
    state = tx.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum(money_units("TotalPrice")).alias("amount"),
        F.max("InvoiceDate").alias("last"),
    )
    writer = state.writeStream.outputMode("update").foreachBatch(ChangelogSink(changelog))
    return _start(writer, checkpoint, once)


def read_rfm_base(spark: SparkSession, changelog: str) -> DataFrame:
    """rfm_base over every line seen so far, from the changelog of :func:`start_rfm_state`."""
    invoices = latest_rows(spark, changelog, RFM_KEYS, ["amount", "last"])
    per_customer = invoices.groupBy("CustomerID").agg(
        F.max("last").alias("last"),
        F.count(F.lit(1)).alias("Frequency"),
        units_to_money(F.sum("amount")).alias("Monetary"),
    ).checkpoint(eager=True)
    ref = per_customer.agg(F.max("last")).scalar()
    return per_customer.select(
        "CustomerID", days_between("last", ref).alias("Recency"), "Frequency", "Monetary"
    )


# Monthly revenue

MONTHLY_KEYS = ["month", "InvoiceNo", "CustomerID"]


def start_monthly_state(raw: DataFrame, changelog: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep revenue per (invoice month, invoice, customer); late lines land in their invoice month."""
    tx = clean_transactions(raw).where(F.col("InvoiceDate").isNotNull())
    state = tx.groupBy(invoice_month().alias("month"), "InvoiceNo", "CustomerID").agg(
        F.sum(money_units("TotalPrice")).alias("amount")
    )
    writer = state.writeStream.outputMode("update").foreachBatch(ChangelogSink(changelog))
    return _start(writer, checkpoint, once)


def read_monthly_revenue(spark: SparkSession, changelog: str) -> DataFrame:
    """monthly_revenue over every line seen so far, from :func:`start_monthly_state`'s changelog."""
    rows = latest_rows(spark, changelog, MONTHLY_KEYS, ["amount"])
    return rows.groupBy("month").agg(
        units_to_money(F.sum("amount")).alias("revenue"),
        F.count_distinct("InvoiceNo").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
    )


# Running quality counts


def start_quality_counts(raw: DataFrame, changelog: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Keep running counts of lines, missing customers, cancellations, bad amounts and clean lines."""
    counts = typed_lines(raw, amounts_only=True).agg(*quality.check_counts())
    writer = counts.writeStream.outputMode("update").foreachBatch(ChangelogSink(changelog))
    return _start(writer, checkpoint, once)


QUALITY_COUNT_COLUMNS = ("raw_lines", "missing_customer", "cancelled", "invalid_amount", "clean_lines")


def read_quality_counts(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest running quality counts."""
    latest = latest_rows(spark, changelog, [], list(QUALITY_COUNT_COLUMNS))
    return latest.select(*[F.col(c).cast("long").alias(c) for c in QUALITY_COUNT_COLUMNS])


# Equivalent SQL (DuckDB): once drained, each stream equals the batch result.
STREAM_CLEAN_LINES_SQL = CLEAN_TRANSACTIONS_SQL.replace(
    "AS TotalPrice\nFROM invoice_lines", "AS TotalPrice, source_file, loaded_at\nFROM invoice_lines"
)
STREAM_QUALITY_COUNTS_SQL = """SELECT
  CAST(SUM(CASE WHEN "check" = 'raw_lines' THEN lines END) AS BIGINT) AS raw_lines,
  CAST(SUM(CASE WHEN "check" = 'missing_customer' THEN lines END) AS BIGINT) AS missing_customer,
  CAST(SUM(CASE WHEN "check" = 'cancelled' THEN lines END) AS BIGINT) AS cancelled,
  CAST(SUM(CASE WHEN "check" = 'invalid_amount' THEN lines END) AS BIGINT) AS invalid_amount,
  CAST(SUM(CASE WHEN "check" = 'clean_lines' THEN lines END) AS BIGINT) AS clean_lines
FROM (""" + quality.QUALITY_REPORT_SQL + ")"
