"""Reading delivered raw invoice lines.

Raw lines are read with a declared all-text schema and no type inference, so
every cell reaches cleaning exactly as delivered: NULL stays NULL, '' stays ''
and no text is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.schemas import RAW_LINE_SCHEMA, WORKBOOK_COLUMNS
from basketlens.sources.tables import save_table


def read_raw_lines(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Raw lines at ``path`` (Parquet, or CSV/JSON text) with the declared raw schema.

    Columns are the eight workbook columns as text plus ``source_file`` and
    ``loaded_at``. For CSV, header and quoting options may be passed through.
    """
    reader = spark.read.schema(RAW_LINE_SCHEMA).options(**options)
    return reader.format(fmt).load(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<data_dir>/<name>.parquet``."""
    if name == "invoice_lines":
        return read_raw_lines(spark, f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def workbook_lines(raw: DataFrame) -> DataFrame:
    """Only the eight workbook columns of raw lines, in their delivered order."""
    return raw.select(*WORKBOOK_COLUMNS)


def load_raw_lines(
    spark: SparkSession,
    path: str,
    table: str | None = "raw_transactions",
    mode: str = "overwrite",
    fmt: str = "parquet",
    root: str | None = None,
) -> DataFrame:
    """Read raw lines with the declared schema and store them unchanged as the raw table.

    Returns the stored table (or, with ``table=None``, the lines as read).
    """
    raw = read_raw_lines(spark, path, fmt)
    if table is None:
        return raw
    save_table(raw, table, mode=mode, root=root)
    return spark.table(table)
