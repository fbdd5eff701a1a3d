import datetime

from pyspark.sql import functions as F

from basketlens.operators import cleaning, customers, measures, quality, rfm
from basketlens.schemas import MASTER_COLUMNS, MASTER_SCHEMA

from golden import MASTER, raw_frame


def _master(spark):
    tx = cleaning.clean_transactions(raw_frame(spark))
    return tx, customers.customer_master(customers.customer_profile(tx))


def test_master_table(spark):
    _, master = _master(spark)
    assert [(f.name, f.dataType) for f in master.schema] == [(f.name, f.dataType) for f in MASTER_SCHEMA]
    got = {r["CustomerID"]: r for r in master.collect()}
    assert len(got) == len(MASTER)
    for cid, rec, freq, mon, code, seg, aov, rate, clv, ten, churn in MASTER:
        r = got[cid]
        assert (r["Recency"], r["Frequency"], r["Monetary"]) == (rec, freq, mon), cid
        assert (r["RFM_Segment_Code"], r["Segment"]) == (code, seg), cid
        assert (r["AOV"], r["Monthly_Purchase_Rate"], r["Predicted_CLV"]) == (aov, rate, clv), cid
        assert (r["Tenure_Days"], r["Churn_Status"]) == (ten, churn), cid


def test_quality_counts(spark):
    rows = {r["check"]: r["lines"] for r in quality.quality_report(raw_frame(spark)).collect()}
    assert rows == {"raw_lines": 18, "missing_customer": 2, "cancelled": 1, "invalid_amount": 2, "clean_lines": 13}


def test_reference_date_ignores_dropped_lines(spark):
    tx = cleaning.clean_transactions(raw_frame(spark))
    assert rfm.reference_date(tx).first()[0] == datetime.datetime(2011, 12, 9, 6, 0)


def test_whole_table_measures(spark):
    tx, master = _master(spark)
    r = measures.sliced_measures(tx, master).first()
    assert r["total_revenue"] == 980.0
    assert r["total_orders"] == 11
    assert abs(r["avg_order_value"] - 980.0 / 11) < 1e-9
    assert (r["total_customers"], r["churned_customers"], r["active_customers"]) == (7, 3, 4)
    assert abs(r["churn_rate_pct"] - 300.0 / 7) < 1e-9
    assert r["revenue_at_risk"] == 370.0
    assert r["total_predicted_clv"] == 5700.0
    tenure = customers.avg_repeat_tenure(customers.customer_tenure(tx)).first()[0]
    assert abs(tenure - 370.0 / 3) < 1e-9


def test_country_slices_count_a_customer_in_each_country(spark):
    tx, master = _master(spark)
    by = {r["Country"]: r for r in measures.measures_by_country(tx, master).collect()}
    assert {c: r["total_predicted_clv"] for c, r in by.items()} == {"UK": 4500.0, "DE": 1200.0, "FR": 540.0}
    assert by["FR"]["total_customers"] == 1 and by["FR"]["total_revenue"] == 300.0


def test_customer_filter_narrows_lines(spark):
    tx, master = _master(spark)
    r = measures.total_revenue(tx, master, customer_filter=F.col("Segment") == "Champions").first()
    assert r["total_revenue"] == 450.0
    r = measures.total_customers(tx, master, tx_filter=F.col("Country") == "DE").first()
    assert r["total_customers"] == 1


def test_empty_input_gives_empty_tables_and_null_ratios(spark):
    tx = cleaning.clean_transactions(raw_frame(spark).limit(0))
    master = customers.customer_master(customers.customer_profile(tx))
    assert master.count() == 0
    r = measures.sliced_measures(tx, master).first()
    assert r["total_customers"] == 0 and r["total_orders"] == 0
    assert r["total_revenue"] is None and r["churn_rate_pct"] is None and r["avg_order_value"] is None


def test_unparseable_customer_is_scored_but_not_in_master(spark):
    # A made-up line whose customer id is text: kept as a clean line with a NULL id.
    from golden import RAW

    rows = RAW + [("2001", "A", "mug", "1", "40700.5", "5.0", "abc", "UK")]
    tx = cleaning.clean_transactions(raw_frame(spark, rows))
    prof = customers.customer_profile(tx)
    assert prof.where(F.col("CustomerID").isNull()).count() == 1
    master = customers.customer_master(prof)
    assert master.count() == 7
    assert master.columns == list(MASTER_COLUMNS)
