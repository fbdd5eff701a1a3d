import datetime

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketlens.operators import cleaning, models
from basketlens.plans import jobs
from basketlens.sources.raw import read_table

from helpers import data_root


def test_churn_model_ranks_churners_and_covers_the_right_customers(spark):
    data = f"{data_root()}/sf0.01"
    out = jobs.churn_probability_model(spark, data)
    assert out.columns == ["CustomerID", "churn_probability", "churned_next_90d"]
    rows = out.collect()
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    assert len({r["CustomerID"] for r in rows}) == len(rows)

    scored = out.withColumn("label", F.col("churned_next_90d").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.70

    # Brute force: customers with a dated line at or before the cutoff, label from lines after it.
    tx = cleaning.clean_transactions(read_table(spark, data, "invoice_lines"))
    local = tx.where("CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL").select("CustomerID", "InvoiceDate").collect()
    cutoff = max(r[1] for r in local) - datetime.timedelta(days=90)
    before = {r[0] for r in local if r[1] <= cutoff}
    after = {r[0] for r in local if r[1] > cutoff}
    assert {r["CustomerID"] for r in rows} == before
    assert all(r["churned_next_90d"] == (r["CustomerID"] not in after) for r in rows)


def test_equal_histories_get_equal_probabilities(spark):
    # Made-up twins: two customers with identical lines.
    from golden import RAW, raw_frame

    twins = [r[:6] + ("8", r[7]) for r in RAW if r[6] == "1"] + [r[:6] + ("9", r[7]) for r in RAW if r[6] == "1"]
    twins = [(("T" + r[0]) if r[6] == "9" and r[0] else r[0],) + r[1:] for r in twins]
    tx = cleaning.clean_transactions(raw_frame(spark, RAW + twins))
    out = {r["CustomerID"]: r["churn_probability"] for r in models.churn_probability_model(tx).collect()}
    assert abs(out[8] - out[9]) < 1e-12


def test_probabilistic_clv_beats_naive_forecasts_on_held_out_months(spark):
    data = f"{data_root()}/sf0.01"
    tx = cleaning.clean_transactions(read_table(spark, data, "invoice_lines"))
    end = tx.agg(F.max("InvoiceDate")).first()[0]
    cutoff = end - datetime.timedelta(days=180)
    fitted = models.probabilistic_clv(tx, horizon_days=180, reference=cutoff)
    actual = (
        tx.where((F.col("InvoiceDate") > F.lit(cutoff)) & F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(F.count_distinct("InvoiceNo").alias("later"))
    )
    rows = fitted.join(actual, "CustomerID", "left").fillna(0, ["later"]).collect()
    assert len(rows) == fitted.count() > 100
    pred = [r["expected_purchases"] for r in rows]
    real = [r["later"] for r in rows]
    mean = sum(real) / len(real)
    model_err = sum(abs(p - a) for p, a in zip(pred, real))
    flat_err = sum(abs(mean - a) for a in real)
    assert model_err < flat_err
    # Simple history forecast: the same purchase rate as before the cutoff.
    hist_rate = [r["repeat_purchases"] / max(r["age_days"], 1) * 180 for r in rows]
    assert model_err < sum(abs(h - a) for h, a in zip(hist_rate, real))
    assert all(r["expected_spend"] > 0 and r["predicted_clv"] >= 0 for r in rows)


def test_log_gamma_matches_the_standard_library():
    import math

    import numpy as np

    z = np.array([1e-3, 0.5, 1.0, 2.5, 6.9, 7.0, 30.0, 1234.5])
    got = models.log_gamma(z)
    assert all(abs(g - math.lgamma(v)) < 1e-9 * max(1.0, abs(math.lgamma(v))) for g, v in zip(got, z))


def test_a_purchase_model_that_has_not_settled_is_an_error(spark):
    # Made-up histories: repeat purchases, days to the last one, days observed.
    rows = [(x, float(10 * x), 100.0) for x in range(5) for _ in range(4)]
    histories = spark.createDataFrame(rows, "x long, t_x double, age double")
    with pytest.raises(RuntimeError, match="no stable purchase model"):
        models.fit_bgnbd(histories, max_rounds=2)
