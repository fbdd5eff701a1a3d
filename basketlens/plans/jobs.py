"""Ready-to-run jobs over a folder of stored tables.

Each job takes a session and the folder that holds the Parquet tables
(``invoice_lines``, ``workbook_files``, ``customer_snapshot``) and returns a
lazy DataFrame; nothing is collected. Jobs that store tables or keep state
write below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import (
    cancellations,
    cleaning,
    clusters,
    cohorts,
    customers,
    forecast,
    history,
    measures,
    models,
    products,
    quality,
    reach,
    reports,
    rfm,
    sequences,
    shifts,
)
from basketlens.plans import incremental, refresh
from basketlens.schemas import MASTER_SCHEMA
from basketlens.session import run_folder
from basketlens.sources.raw import load_raw_lines as _load_raw_lines
from basketlens.sources.raw import read_table
from basketlens.sources.tables import save_table
from basketlens.streaming import lines


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw invoice lines, read with the declared all-text schema."""
    return read_table(spark, data_dir, "invoice_lines")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table derived from the raw lines."""
    return cleaning.clean_transactions(raw_lines(spark, data_dir))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored per-customer profile, NULL id included (checkpointed)."""
    return customers.customer_profile(clean_lines(spark, data_dir))


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer master table."""
    return customers.customer_master(profile(spark, data_dir))


# Cleaning


def cast_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_transactions(raw_lines(spark, data_dir))


def convert_serial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.convert_serial_dates(raw_lines(spark, data_dir))


def filter_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_lines(raw_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their reasons, stored as the table ``rejected_lines`` beside the clean one."""
    save_table(cleaning.rejected_lines(raw_lines(spark, data_dir)), "rejected_lines", mode="overwrite")
    return spark.table("rejected_lines")


# RFM


def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.reference_date(clean_lines(spark, data_dir))


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_base(clean_lines(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(spark, data_dir).select(*rfm.RFM_BASE_COLUMNS, *rfm.SCORE_COLUMNS)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(profile(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_summary(profile(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    base = rfm.rfm_base(clean_lines(spark, data_dir)).checkpoint(eager=True)
    return rfm.approx_rfm_scores(base)


# Tenure, lifetime value and churn


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_tenure(clean_lines(spark, data_dir))


def avg_repeat_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.avg_repeat_tenure(customer_tenure(spark, data_dir))


def customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_clv(profile(spark, data_dir))


def clv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.clv_by_segment(customer_clv(spark, data_dir))


def top_customers_by_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.top_customers_by_clv(customer_clv(spark, data_dir))


def churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_status(profile(spark, data_dir))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_summary(figures(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.churn_by_segment(churn_status(spark, data_dir))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return master(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines from the raw table, stored as the table ``clean_transactions``."""
    save_table(clean_lines(spark, data_dir), "clean_transactions", mode="overwrite")
    return spark.table("clean_transactions")


# Dashboard measures


def _invoices_and_master(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Invoice-level lines by Country and the master table built from them: one scan of the lines."""
    inv = customers.invoice_summary(clean_lines(spark, data_dir))
    prof = customers.customer_profile(inv, first="FirstPurchase", last="LastPurchase")
    return inv, customers.customer_master(prof)


def measures_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    inv = customers.invoice_summary(clean_lines(spark, data_dir))
    return measures.measures_by_country(inv, customers.customer_figures(inv, first="FirstPurchase", last="LastPurchase"))


def measures_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measures_by_segment(*_invoices_and_master(spark, data_dir))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.measures_by_country_and_segment(*_invoices_and_master(spark, data_dir))


def figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identified customer: spend, predicted value and churn, without scores or segments."""
    return customers.customer_figures(clean_lines(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.total_revenue(clean_lines(spark, data_dir), None)


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.order_totals(clean_lines(spark, data_dir)).select("total_orders")


def avg_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.order_totals(clean_lines(spark, data_dir)).select("avg_order_value")


def _measure(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(clean_lines(spark, data_dir), figures(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


total_customers = _measure(measures.total_customers)
churned_customers = _measure(measures.churned_customers)
churn_rate_pct = _measure(measures.churn_rate_pct)
active_customers = _measure(measures.active_customers)
total_predicted_clv = _measure(measures.total_predicted_clv)
avg_predicted_clv = _measure(measures.avg_predicted_clv)
revenue_at_risk = _measure(measures.revenue_at_risk)


# Reports


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(clean_lines(spark, data_dir))


def monthly_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    # An invoice's lines of one month, with the time of the first: enough for the profile and the months.
    tx = clean_lines(spark, data_dir).withColumn("month", reports.invoice_month())
    invoices = customers.invoice_summary(tx, by=("month",))
    prof = customers.customer_profile(invoices, first="FirstPurchase", last="LastPurchase")
    dated = invoices.withColumnRenamed("FirstPurchase", "InvoiceDate")
    return reports.monthly_revenue_by_segment(dated, customers.customer_master(prof))


def top_countries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_countries_by_revenue(clean_lines(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_revenue(clean_lines(spark, data_dir))


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_contribution(master(spark, data_dir))


def recency_frequency_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recency_frequency_grid(master(spark, data_dir))


def clv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clv_distribution(figures(spark, data_dir))


def churn_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.churn_threshold_sweep(figures(spark, data_dir))


def approx_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_customers_by_country(clean_lines(spark, data_dir))


def approx_clv_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_clv_percentiles(figures(spark, data_dir))


# Profiling and validation


def missing_customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_customer_count(raw_lines(spark, data_dir))


def cancelled_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cancelled_line_count(raw_lines(spark, data_dir))


def invalid_amount_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_amount_count(raw_lines(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(raw_lines(spark, data_dir))


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_range(clean_lines(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_lines(spark, data_dir)
    tx = cleaning.clean_transactions(raw)
    # The master table has one row for each identified customer.
    ids = tx.where("CustomerID IS NOT NULL").select("CustomerID").distinct()
    return quality.table_profile({"raw": raw, "clean": tx, "master": ids}, {"master": MASTER_SCHEMA})


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    invoices = customers.invoice_summary(clean_lines(spark, data_dir), by=())
    prof = customers.customer_profile(invoices, first="FirstPurchase", last="LastPurchase")
    return quality.reconcile(invoices, prof, customers.customer_master(prof))


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.file_load_audit(raw_lines(spark, data_dir), read_table(spark, data_dir, "workbook_files"))


# Behaviour over time


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_retention(clean_lines(spark, data_dir))


def customer_lifespan_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.customer_lifespan_survival(figures(spark, data_dir))


def monthly_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.monthly_segment_history(clean_lines(spark, data_dir))


# Storage, export and the whole job


def load_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines read with the declared schema and stored as ``raw_transactions``."""
    return _load_raw_lines(spark, f"{data_dir}/invoice_lines.parquet", table="raw_transactions")


def save_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.save_stage_tables(raw_lines(spark, data_dir), mode="overwrite")


def export_dashboard_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = clean_lines(spark, data_dir)
    master_table = customers.customer_master(customers.customer_profile(tx))
    return refresh.export_dashboard_csv(master_table, tx, run_folder(spark, "export_dashboard_csv"))


def run_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.run_full_refresh(raw_lines(spark, data_dir), output_dir=run_folder(spark, "run_full_refresh"))


def upsert_customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the earlier master snapshot, then merge the master computed from the raw lines into it."""
    save_table(read_table(spark, data_dir, "customer_snapshot"), "stored_customer_master", mode="overwrite")
    prof = customers.customer_profile(clean_lines(spark, data_dir))
    # The reference date is the latest purchase of any customer, read from the checkpointed profile.
    as_of = prof.agg(F.max("LastPurchase")).first()[0]
    return refresh.upsert_customer_master("stored_customer_master", customers.customer_master(prof), as_of)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.segment_migration(read_table(spark, data_dir, "customer_snapshot"), master(spark, data_dir))


# Streams: each job drains the lines available now and returns the sink's result.


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # The file stream source lists a folder or a glob; a glob that matches
    # only the stored table lets a single Parquet file (or a folder of them) stream.
    path = f"{data_dir}/invoice_lines.parquet"
    return lines.raw_line_stream(spark, f"{path[:-1]}[{path[-1]}]")


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_clean_lines")
    _drain(lines.start_clean_lines(_line_stream(spark, data_dir), f"{folder}/sink", f"{folder}/checkpoint"))
    return lines.read_clean_lines(spark, f"{folder}/sink")


def stream_rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_rfm_base")
    _drain(lines.start_rfm_state(_line_stream(spark, data_dir), f"{folder}/changelog", f"{folder}/checkpoint"))
    return lines.read_rfm_base(spark, f"{folder}/changelog")


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_monthly_revenue")
    _drain(lines.start_monthly_state(_line_stream(spark, data_dir), f"{folder}/changelog", f"{folder}/checkpoint"))
    return lines.read_monthly_revenue(spark, f"{folder}/changelog")


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_quality_counts")
    _drain(lines.start_quality_counts(_line_stream(spark, data_dir), f"{folder}/changelog", f"{folder}/checkpoint"))
    return lines.read_quality_counts(spark, f"{folder}/changelog")


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered workbooks in three runs (first arrival, midway, all) and return the clean table."""
    state = run_folder(spark, "incremental_ingest")
    raw = raw_lines(spark, data_dir)
    manifest = read_table(spark, data_dir, "workbook_files")
    first, last = manifest.agg(F.min("received_at"), F.max("received_at")).first()
    cuts = [first, first + (last - first) / 2, None] if first is not None else [None]
    for cut in cuts:
        incremental.ingest_run(raw, manifest, state, cut)
    return incremental.loaded_clean_lines(spark, state)


def churn_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.churn_probability_model(clean_lines(spark, data_dir))


def probabilistic_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.probabilistic_clv(clean_lines(spark, data_dir))


def rejected_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rejected_reason_summary(raw_lines(spark, data_dir))


def rejected_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rejected_by_file(raw_lines(spark, data_dir), read_table(spark, data_dir, "workbook_files"))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_purchase_gaps(clean_lines(spark, data_dir))


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellations.match_cancellations(raw_lines(spark, data_dir))


def product_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_associations(clean_lines(spark, data_dir))


def campaign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    pieces = F.sum("Quantity").alias("Quantity")
    items = customers.invoice_summary(clean_lines(spark, data_dir), by=("StockCode",), also=(pieces,))
    prof = customers.customer_profile(items, first="FirstPurchase", last="LastPurchase")
    return products.campaign_targets(customers.customer_master(prof), items)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revenue_restatement(cleaning.clean_transactions(raw_lines(spark, data_dir), keep=("loaded_at",)))


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.backtest_predictions(clean_lines(spark, data_dir))


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report after each loading month, stored in one table for each data folder."""
    table = f"quality_history_{zlib.crc32(data_dir.encode()):08x}"
    return refresh.record_quality(raw_lines(spark, data_dir), table)


def next_purchase_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.next_purchase_patterns(clean_lines(spark, data_dir))


def product_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_needed = clean_lines(spark, data_dir).select("StockCode", "InvoiceDate", "Quantity", "UnitPrice")
    return shifts.product_shifts(lines_needed.checkpoint(eager=True))


def customers_in_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in the 90 days up to each day, from summaries stored for each data folder."""
    table = f"customer_summaries_{zlib.crc32(data_dir.encode()):08x}"
    return refresh.summarise_customers(raw_lines(spark, data_dir), table)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.revenue_forecast(clean_lines(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.customer_clusters(rfm.rfm_segments(profile(spark, data_dir)))
