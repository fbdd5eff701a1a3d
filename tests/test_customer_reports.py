"""Small inputs with results worked out by hand. All lines are made up for these tests."""

import datetime

from basketlens.functions.money import money_sum
from basketlens.operators import cohorts, quality, reports
from basketlens.operators.models import churn_probability_model
from basketlens.schemas import WORKBOOK_COLUMNS
from basketlens.sources.tables import save_table

CLEAN = "CustomerID int, InvoiceNo string, InvoiceDate timestamp_ntz, TotalPrice double"


def clean(spark, rows):
    day = lambda text: datetime.datetime.fromisoformat(text) if text else None
    return spark.createDataFrame([(c, i, day(d), p) for c, i, d, p in rows], CLEAN)


def test_money_sums_neither_cap_nor_round(spark):
    total = lambda *prices: spark.createDataFrame([(p,) for p in prices], "p double").agg(money_sum("p")).first()[0]
    assert total(1e16) == 1e16
    assert total(1e300, 1.0) == 1e300
    assert abs(total(0.00004, 0.00004, 0.00004) - 0.00012) < 1e-15
    assert abs(total(1e-10) - 1e-10) < 1e-24
    assert total(0.1, 0.2) == 0.3
    assert total(0.1, -0.3) == -0.2


def test_segment_history_has_every_month(spark):
    tx = clean(spark, [(1, "1", "2022-02-10", 5.0), (2, "2", "2022-02-11", 7.0), (1, "3", "2022-06-01", 1.0)])
    got = {(str(r.month)[:7], r.CustomerID): (r.Recency, r.Frequency, r.Monetary) for r in cohorts.monthly_segment_history(tx).collect()}
    assert {m for m, _ in got} == {"2022-02", "2022-03", "2022-04", "2022-05", "2022-06"}
    assert got["2022-04", 1] == (1, 1, 5.0)
    assert got["2022-06", 2] == (110, 1, 7.0)


def test_repeat_purchase_gaps(spark):
    tx = clean(
        spark,
        [
            (1, "1", "2022-01-01", 1.0), (1, "1", "2022-01-02", 1.0), (1, "2", "2022-01-11", 1.0), (1, "3", "2022-01-11", 1.0),
            (2, "4", "2022-01-01", 1.0), (2, "5", "2022-02-01", 1.0), (3, "6", "2022-01-01", 1.0), (None, "7", "2022-01-09", 1.0),
            (3, "8", None, 1.0),
        ],
    )
    got = sorted(tuple(r) for r in reports.repeat_purchase_gaps(tx).collect())
    assert got == [(0, 1, 1 / 3, 2), (10, 1, 2 / 3, 1), (31, 1, 1.0, 0)]


def test_rejected_by_file(spark):
    line = dict(InvoiceNo="1", StockCode="P1", Description="CUP", Quantity="1", InvoiceDate="44000", UnitPrice="2", CustomerID="7", Country="France")
    lines = [line | {"source_file": "a"}, line | {"source_file": "a", "Quantity": "0", "CustomerID": None}, line | {"source_file": "b", "InvoiceNo": "C1"}]
    raw = spark.createDataFrame([tuple(x[c] for c in (*WORKBOOK_COLUMNS, "source_file")) for x in lines], ", ".join(f"{c} string" for c in (*WORKBOOK_COLUMNS, "source_file")))
    files = spark.createDataFrame([("a", "ops")], "source_file string, uploaded_by string")
    got = {tuple(r) for r in quality.rejected_by_file(raw, files).collect()}
    assert got == {("a", "missing_customer", "ops", 1, 0.5), ("a", "bad_quantity", "ops", 1, 0.5), ("b", "cancelled", None, 1, 1.0)}


def test_churn_model_scores_after_a_table_was_saved(spark):
    save_table(spark.range(3).toDF("x"), "saved_before_scoring")
    rows = [(c, f"{c}-{k}", f"2022-{m:02}-{1 + c % 27:02}", 5.0) for c in range(60) for k, m in enumerate((1, 2, 3) if c % 2 else (1, 2, 3, 8, 9))]
    got = churn_probability_model(clean(spark, rows)).collect()
    assert len(got) == 60
    assert all(0 <= r.churn_probability <= 1 for r in got)
