"""The whole job: raw lines to stored stage tables, CSV exports and the master table.

Stage tables are stored under their usual names. Each is written to a fresh
folder and only then made visible under its name (see
:mod:`basketlens.sources.tables`), so a failed run never leaves a
half-written table that looks complete. The scored customer profile is
computed once (one shuffle over the lines, three range sorts over
customers) and every customer table is a projection of it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.parsing import timestamp_ntz_literal
from basketlens.operators import cleaning, customers, history, quality, reach, rfm
from basketlens.schemas import MASTER_COLUMNS
from basketlens.sources.tables import TableExistsError, append_to_table, export_csv, save_table

log = logging.getLogger(__name__)

# Stored name of each stage, in build order.
STAGE_TABLES = (
    "raw_transactions",
    "clean_transactions",
    "rfm_base",
    "rfm_scored",
    "rfm_segmented",
    "customer_tenure",
    "clv_analysis",
    "churn_analysis",
    "master_customer_analytics",
)


LINE_STAGES = ("raw_transactions", "clean_transactions")


def build_stages(
    raw: DataFrame,
    tiles: int = 5,
    lifespan_months: int = 12,
    min_tenure_days: int = 30,
    threshold_days: int = 90,
    tx: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Every stage of the analysis as a DataFrame keyed by its stored name.

    Pass ``tx`` (for example the stored clean table) to build the customer
    stages from it instead of cleaning ``raw`` again. Building the customer
    profile runs its tilings at once.
    """
    tx = cleaning.clean_transactions(raw) if tx is None else tx
    return {"raw_transactions": raw, "clean_transactions": tx, **customer_stages(tx, tiles, lifespan_months, min_tenure_days, threshold_days)}


def customer_stages(
    tx: DataFrame,
    tiles: int = 5,
    lifespan_months: int = 12,
    min_tenure_days: int = 30,
    threshold_days: int = 90,
) -> dict[str, DataFrame]:
    """The seven customer-level stages, all projections of one scored profile."""
    profile = customers.customer_profile(tx, tiles)
    base_cols = [*rfm.RFM_BASE_COLUMNS]
    scored_cols = [*base_cols, *rfm.SCORE_COLUMNS]
    return {
        "rfm_base": profile.select(*base_cols),
        "rfm_scored": profile.select(*scored_cols),
        "rfm_segmented": profile.select(*scored_cols, "RFM_Segment_Code", "Segment"),
        "customer_tenure": profile.select("CustomerID", "FirstPurchase", "LastPurchase", "Tenure_Days"),
        "clv_analysis": customers.customer_clv(profile, lifespan_months, min_tenure_days),
        "churn_analysis": customers.churn_status(profile, threshold_days),
        "master_customer_analytics": customers.customer_master(
            profile, lifespan_months, min_tenure_days, threshold_days
        ).select(*MASTER_COLUMNS),
    }


def store_stages(
    raw: DataFrame, mode: str = "overwrite", root: str | None = None, prefix: str = "", raw_copy: DataFrame | None = None, **params
) -> list[tuple[str, int]]:
    """Store all nine stage tables in build order; returns (name, rows written) per table.

    ``raw_copy``, if given, is stored as the raw table in place of ``raw``: the same
    rows, with something observed on the way.

    The customer stages are built from the stored, typed clean table, so the
    raw text is parsed once. ``mode='errorifexists'`` fails before anything is
    written if any of the tables exists.
    """
    spark = raw.sparkSession
    found = [prefix + name for name in STAGE_TABLES if spark.catalog.tableExists(prefix + name)]
    if found and mode in ("errorifexists", "error"):
        raise TableExistsError(f"already stored: {', '.join(found)}")
    written = [("raw_transactions", save_table(raw if raw_copy is None else raw_copy, prefix + "raw_transactions", mode=mode, root=root))]
    tx = cleaning.clean_transactions(raw)
    written.append(("clean_transactions", save_table(tx, prefix + "clean_transactions", mode=mode, root=root)))
    stored_tx = spark.table(prefix + "clean_transactions")
    for name, df in customer_stages(stored_tx, **params).items():
        written.append((name, save_table(df, prefix + name, mode=mode, root=root)))
    return written


def save_stage_tables(
    raw: DataFrame, mode: str = "overwrite", root: str | None = None, prefix: str = "", **params
) -> DataFrame:
    """Store all nine stage tables; returns (table_name, rows) with the rows written."""
    written = store_stages(raw, mode, root, prefix, **params)
    return raw.sparkSession.createDataFrame(written, "table_name string, rows bigint")


def export_dashboard_csv(
    master: DataFrame, tx: DataFrame, output_dir: str, mode: str = "errorifexists", compression: str = "none"
) -> DataFrame:
    """Write the master table and the clean lines as CSV folders; returns rows written per dataset."""
    spark = master.sparkSession
    out = output_dir.rstrip("/")
    written = [
        ("master_customer_analytics", export_csv(master, f"{out}/master_customer_analytics", mode, compression)),
        ("clean_transactions", export_csv(tx, f"{out}/clean_transactions", mode, compression)),
    ]
    return spark.createDataFrame(written, "dataset string, rows bigint")


def run_full_refresh(
    raw: DataFrame,
    output_dir: str | None = None,
    root: str | None = None,
    prefix: str = "",
    compression: str = "gzip",
    **params,
) -> DataFrame:
    """Profile, clean, score, value and flag customers; store every stage and export.

    Quality findings are stored as the table ``quality_report``, logged, and never stop the run. Returns the stored
    master table. Running again on the same input gives the same rows and
    replaces every stored table. The CSV exports are compressed, because as plain
    text the clean lines take several times the space of all stored tables; pass
    ``compression='none'`` for a tool that cannot read ``.csv.gz``.
    """
    spark: SparkSession = raw.sparkSession
    # The checks are counted while the raw copy is written, not in a pass of their own.
    counts = Observation()
    checked = cleaning.typed_lines(raw, amounts_only=True).observe(counts, *quality.check_counts()).select(*raw.columns)
    for name, rows in store_stages(raw, "overwrite", root, prefix, checked, **params):
        log.info("stored %s: %d rows", prefix + name, rows)
    save_table(quality.report_of(spark.createDataFrame([counts.get])), prefix + "quality_report", root=root)
    for row in spark.table(prefix + "quality_report").collect():
        log.info("quality %s: %s lines (share %s)", row["check"], row["lines"], row["share"])
    master = spark.table(prefix + "master_customer_analytics")
    if output_dir:
        export_dashboard_csv(master, spark.table(prefix + "clean_transactions"), output_dir, compression=compression)
    return master


def record_quality(raw: DataFrame, table: str, root: str | None = None) -> DataFrame:
    """Keep the quality report of every loading month of ``raw`` in the stored ``table`` and return it.

    Months recorded before take the new values; others in the table stay as they are.
    """
    spark = raw.sparkSession
    found = history.quality_by_month(raw)
    if spark.catalog.tableExists(table):
        found = found.checkpoint(eager=True)
        found = found.unionByName(spark.table(table).join(found.select("run_month").distinct(), "run_month", "left_anti"))
    save_table(found, table, root=root)
    return spark.table(table)


def summarise_customers(raw: DataFrame, table: str, root: str | None = None) -> DataFrame:
    """Add the lines loaded since the last call to the customer summaries in ``table``, and report active customers.

    The summaries say up to which load they reach. Lines of that load itself are
    added again, which changes nothing.
    """
    spark = raw.sparkSession
    last = raw.agg(F.max("loaded_at")).first()[0]
    if spark.catalog.tableExists(table):
        summarised = spark.table(table).agg(F.max("loaded_at")).first()[0]
        raw = raw.where(F.col("loaded_at") >= timestamp_ntz_literal(summarised)) if summarised else raw
    found = reach.customer_summaries(cleaning.clean_transactions(raw))
    append_to_table(found.withColumn("loaded_at", timestamp_ntz_literal(last)), table, root)
    return reach.active_customers_by_day(spark.table(table))


def upsert_customer_master(stored: str, fresh: DataFrame, snapshot_at, root: str | None = None) -> DataFrame:
    """Merge a fresh master into the stored master table ``stored`` and return the result.

    Customers in ``fresh`` take its 14 values and ``snapshot_at``; customers
    only in the stored table keep their row unchanged. The merged table is
    written to a new folder and then swapped in, so the merge is atomic, and
    repeating it with the same inputs changes nothing.
    """
    spark = fresh.sparkSession
    current = spark.table(stored)
    new_rows = fresh.select(
        *[F.col(c) for c in MASTER_COLUMNS], timestamp_ntz_literal(snapshot_at).alias("snapshot_at")
    )
    kept = current.join(fresh.select("CustomerID"), "CustomerID", "left_anti").select(
        F.col("CustomerID").cast("int").alias("CustomerID"),
        *[F.col(c) for c in MASTER_COLUMNS[1:]],
        F.col("snapshot_at").cast("timestamp_ntz").alias("snapshot_at"),
    )
    merged = new_rows.unionByName(kept)
    save_table(merged, stored, mode="overwrite", root=root)
    return spark.table(stored)


# Equivalent SQL (DuckDB): the row count of every stored stage and export.
_STAGE_SOURCES = {
    "raw_transactions": "invoice_lines",
    "clean_transactions": "clean",
    "rfm_base": "base",
    "rfm_scored": "scored",
    "rfm_segmented": "segmented",
    "customer_tenure": "tenure",
    "clv_analysis": "clv",
    "churn_analysis": "churn",
    "master_customer_analytics": "master",
}

SAVE_STAGE_TABLES_SQL = f"WITH {customers.CUSTOMER_CTES}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM {src}" for name, src in _STAGE_SOURCES.items()
)

EXPORT_DASHBOARD_CSV_SQL = (
    f"WITH {customers.CUSTOMER_CTES}\n"
    "SELECT 'master_customer_analytics' AS dataset, CAST(COUNT(*) AS BIGINT) AS rows FROM master\n"
    "UNION ALL SELECT 'clean_transactions', CAST(COUNT(*) AS BIGINT) FROM clean"
)
