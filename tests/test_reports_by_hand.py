"""Reports on the hand-checked lines of ``golden``, with values worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from basketlens.operators import (
    cleaning,
    cohorts,
    customers,
    history,
    measures,
    quality,
    reports,
    rfm,
)

from golden import MASTER, raw_frame
from helpers import rows_of

month = lambda m: datetime.date(2011, m, 1)


@pytest.fixture(scope="module")
def tx(spark):
    return cleaning.clean_transactions(raw_frame(spark)).checkpoint()


@pytest.fixture(scope="module")
def master(tx):
    return customers.customer_master(customers.customer_profile(tx)).checkpoint()


def found(df):
    """Rows by their first column."""
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_reports_by_segment(master):
    # Every customer has a segment of their own; all of them spent 980.
    spend = {row[5]: row[3] for row in MASTER}
    assert found(rfm.segment_summary(master)) == {s: (1, m, m) for s, m in spend.items()}
    assert found(customers.clv_by_segment(customers.customer_clv(master)))["Champions"] == (1, 450.0, 540.0, 540.0)
    churned = {"At Risk": 1, "Lost": 2, "Hibernating": 3}
    got = found(reports.segment_contribution(master))
    for segment, m in spend.items():
        lost = m if segment in churned else 0.0
        assert got[segment] == pytest.approx((1, 1 / 7, m, m / 980, lost, lost / 980, churned.get(segment, 4)))
    assert found(customers.churn_by_segment(master)) == {s: (1, int(s in churned), 100.0 * (s in churned)) for s in spend}


def test_churn_and_lifetime_value(tx, master):
    assert found(customers.churn_summary(master)) == {"Active": (4, 57.14, 610.0), "Churned": (3, 42.86, 370.0)}
    top = [tuple(r)[:2] for r in customers.top_customers_by_clv(customers.customer_clv(master)).orderBy("rank").collect()]
    assert top == [(1, 5), (2, 3), (3, 4), (4, 1), (5, 7), (6, 2), (7, 6)]
    bands = {k: v for *k, n, v in map(tuple, reports.clv_distribution(master).collect()) if n for k in [tuple(k)]}
    assert bands == {(100.0, 250.0): 240.0, (250.0, 500.0): 360.0, (500.0, 1000.0): 540.0, (1000.0, 2500.0): 4560.0}
    assert measures.avg_predicted_clv(tx, master).first()[0] == pytest.approx(5700 / 7)
    # Days without a purchase: 0, 1, 30, 90, 91, 186 and 286.
    sweep = {k: (v[0], v[3]) for k, v in found(reports.churn_threshold_sweep(master)).items()}
    assert (sweep[30], sweep[90], sweep[270], sweep[365]) == ((4, 490.0), (3, 370.0), (1, 160.0), (0, None))
    grid = {tuple(r)[:2]: tuple(r)[2:] for r in reports.recency_frequency_grid(master).where("Frequency > 1").collect() if r[2] != "At Risk"}
    assert grid == {(0, 3): ("Champions", 1, 450.0), (3, 2): ("Cant Lose Them", 1, 120.0)}


def test_revenue_by_month_country_and_product(tx, master):
    assert found(reports.monthly_revenue(tx)) == {
        month(2): (210.0, 2, 2), month(6): (10.0, 1, 1), month(7): (100.0, 1, 1), month(8): (160.0, 2, 2),
        month(9): (160.0, 2, 2), month(11): (30.0, 1, 1), month(12): (310.0, 2, 2),
    }
    august = reports.monthly_revenue_by_segment(tx, master).where("month = '2011-08-01'")
    assert rows_of(august) == [(month(8), "Cant Lose Them", 60.0, 1), (month(8), "Champions", 100.0, 1)]
    share = lambda x: round(x / 980, 6)
    assert rows_of(reports.top_countries_by_revenue(tx, 2)) == [(1, "UK", 480.0, share(480)), (2, "FR", 300.0, share(300))]
    assert rows_of(reports.top_products_by_revenue(tx, 1)) == [(1, "B", "lamp", 780.0, 39, share(780))]


def test_cohorts_and_survival(tx, master):
    rows = cohorts.cohort_retention(tx).where("active_customers > 0 AND month_offset > 0")
    # Customer 1 of February came back in August and December, customer 4 of July in September, 3 of August in September.
    assert rows_of(rows) == [(month(2), 10, 2, 1, 0.5), (month(2), 6, 2, 1, 0.5), (month(7), 2, 1, 1, 1.0), (month(8), 1, 1, 1, 1.0)]
    # Two of seven leave at once; one of the three left leaves after 60 days.
    assert rows_of(cohorts.customer_lifespan_survival(master)) == [(0, 7, 2, round(5 / 7, 6)), (60, 3, 1, round(10 / 21, 6))]


def test_table_checks(spark, tx, master):
    assert rows_of(quality.date_range(tx)) == [(datetime.datetime(2011, 2, 12, 12), datetime.datetime(2011, 12, 9, 6))]
    assert rows_of(quality.table_profile({"t": tx.select("InvoiceNo", "Quantity")})) == [("t", "InvoiceNo", 1, "string", 13), ("t", "Quantity", 2, "int", 13)]
    assert all(r.ok for r in quality.reconcile(tx, master, master).collect())
    # A master table that lost customer 7, who spent 30, no longer agrees with the lines or the scores.
    failed = {r.check: (r.expected, r.actual) for r in quality.reconcile(tx, master, master.where("CustomerID < 7")).collect() if not r.ok}
    assert failed == {"rfm_vs_master_customers": (7.0, 6.0), "line_revenue": (980.0, 950.0)}


def test_history_of_loads(spark):
    # The lines of December's invoices 1003 and 1004 arrive a month after the rest.
    late = F.col("InvoiceNo").isin("1003", "1004")
    raw = raw_frame(spark).withColumn("loaded_at", F.when(late, F.lit("2012-02-03")).otherwise(F.lit("2012-01-01")).cast("timestamp_ntz"))
    restated = history.revenue_restatement(cleaning.clean_transactions(raw, keep=("loaded_at",)))
    assert rows_of(restated.where("month = '2011-12-01'")) == [(month(12), datetime.date(2012, 2, 1), 310.0, 2, 310.0)]
    lines = {(r.run_month.month, r.check): r.lines for r in history.quality_by_month(raw).collect()}
    assert (lines[1, "raw_lines"], lines[2, "raw_lines"], lines[1, "clean_lines"], lines[2, "clean_lines"]) == (15, 18, 10, 13)


def test_backtest(spark):
    # As of 1 March 2020: two invoices of 100 within 30 days, so 12 x 2 x 100 a year; 50 were spent.
    day = datetime.datetime
    lines = [(1, "1", day(2020, 1, 1), 100.0), (1, "2", day(2020, 1, 31), 100.0), (1, "3", day(2021, 3, 1), 50.0)]
    (row,) = history.backtest_predictions(spark.createDataFrame(lines, "CustomerID int, InvoiceNo string, InvoiceDate timestamp_ntz, TotalPrice double")).collect()
    assert (row.customers, row.returned_customers, row.predicted_clv, row.actual_spend, row.mean_abs_error) == (1, 1, 2400.0, 50.0, 2350.0)


def test_moves_between_segments_and_files(spark, master):
    stored = master.where("CustomerID IN (1, 4)").withColumn("Segment", F.lit("Lost")).withColumn("Churn_Status", F.lit("Churned"))
    moved = customers.segment_migration(stored.unionByName(stored.where("CustomerID = 1").withColumn("CustomerID", F.lit(99))), master)
    assert moved.count() == 8
    files = spark.createDataFrame([("made-up/file.xlsx", datetime.datetime(2012, 1, 1)), ("empty.xlsx", datetime.datetime(2012, 1, 2))], "source_file string, received_at timestamp_ntz")
    audit = {r.source_file: (r.raw_lines, r.clean_lines, r.revenue) for r in quality.file_load_audit(raw_frame(spark), files).collect()}
    assert audit["made-up/file.xlsx"] == (18, 13, 980.0) and audit["empty.xlsx"][:2] == (0, 0)
