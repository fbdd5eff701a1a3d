"""Learned customer models: churn probability and probabilistic lifetime value.

Churn: features are built from each customer's history up to a cutoff with
plain aggregations over the clean lines, and a logistic regression is fitted
with Spark ML, which trains with distributed gradient passes.

Lifetime value: a BG/NBD purchase model (purchase rates and dropout varying
across customers) fitted by maximum likelihood, with the likelihood summed
on the executors, and a gamma-gamma spend model as a credibility weight.

Only fitted parameters and per-job sums reach the driver.
"""

from __future__ import annotations

import datetime
import sys

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import money_sum
from basketlens.functions.parsing import timestamp_ntz_literal
from basketlens.operators.rfm import days_between

# The likelihood runs in Python workers: ship this module's code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = (
    "recency_days",
    "tenure_days",
    "age_days",
    "log_invoices",
    "log_spend",
    "log_order_value",
    "active_months",
    "invoices_last_90d",
    "invoices_prior_90d",
    "invoices_per_month",
)


def churn_features(tx: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """One row per identified customer with a dated line at or before ``cutoff``.

    Only lines dated at or before the cutoff feed the features; the label
    ``churned_next_90d`` is true when the customer has no line after it.
    """
    dated = tx.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
    at = timestamp_ntz_literal(cutoff)
    before = F.col("InvoiceDate") <= at
    days_to_cutoff = F.datediff(F.to_date(at), F.to_date("InvoiceDate"))
    per_invoice = dated.groupBy("CustomerID", "InvoiceNo").agg(
        F.min(F.when(before, F.col("InvoiceDate"))).alias("first"),
        F.max(F.when(before, F.col("InvoiceDate"))).alias("last"),
        money_sum(F.when(before, F.col("TotalPrice"))).alias("spend"),
        F.max(F.when(~before, F.lit(1)).otherwise(F.lit(0))).alias("has_after"),
        F.min(F.when(before, days_to_cutoff)).alias("age_in_days"),
    )
    hist = per_invoice.where(F.col("first").isNotNull())
    features = hist.groupBy("CustomerID").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("spend").alias("spend"),
        F.count_distinct(F.trunc(F.to_date("last"), "month")).alias("active_months"),
        F.count_if(F.col("age_in_days") < 90).alias("invoices_last_90d"),
        F.count_if((F.col("age_in_days") >= 90) & (F.col("age_in_days") < 180)).alias("invoices_prior_90d"),
    )
    later = per_invoice.groupBy("CustomerID").agg(F.max("has_after").alias("has_after"))
    out = features.join(later, "CustomerID", "left")
    recency = days_between("last", at).cast("double")
    tenure = days_between("first", "last").cast("double")
    age = days_between("first", at).cast("double")
    return out.select(
        "CustomerID",
        recency.alias("recency_days"),
        tenure.alias("tenure_days"),
        age.alias("age_days"),
        F.log1p(F.col("invoices").cast("double")).alias("log_invoices"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.greatest(F.col("spend") / F.col("invoices"), F.lit(0.0))).alias("log_order_value"),
        F.col("active_months").cast("double").alias("active_months"),
        F.col("invoices_last_90d").cast("double").alias("invoices_last_90d"),
        F.col("invoices_prior_90d").cast("double").alias("invoices_prior_90d"),
        (F.col("invoices").cast("double") / (F.greatest(age, F.lit(30.0)) / F.lit(30.0))).alias(
            "invoices_per_month"
        ),
        (F.coalesce(F.col("has_after"), F.lit(0)) == 0).alias("churned_next_90d"),
    )


def churn_probability_model(tx: DataFrame, horizon_days: int = 90, max_iter: int = 100) -> DataFrame:
    """Each customer's probability of making no purchase in the next ``horizon_days``.

    The cutoff is the reference date (latest clean invoice time) minus the
    horizon. The model learns from features up to the cutoff and the observed
    outcome after it, then scores the same customers. Equal histories give
    equal features and so equal probabilities.
    """
    reference = tx.agg(F.max("InvoiceDate")).first()[0]
    if reference is None:
        return tx.sparkSession.createDataFrame(
            [], "CustomerID int, churn_probability double, churned_next_90d boolean"
        )
    cutoff = reference - datetime.timedelta(days=horizon_days)
    data = churn_features(tx, cutoff).withColumn("label", F.col("churned_next_90d").cast("double"))
    data = data.checkpoint(eager=True)
    if data.select("label").distinct().count() < 2:
        rate = data.agg(F.avg("label")).first()[0] or 0.0
        return data.select(
            "CustomerID", F.lit(float(rate)).alias("churn_probability"), "churned_next_90d"
        )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.001),
        ]
    )
    model = pipeline.fit(data)
    # Scored by plain column expressions: the fitted stages hold on to the session, which tasks cannot carry.
    scaler, regression = model.stages[1], model.stages[2]
    margin = F.lit(float(regression.intercept))
    for name, weight, mean, std in zip(FEATURES, regression.coefficients, scaler.mean, scaler.std):
        if std > 0:
            margin = margin + (F.col(name) - F.lit(float(mean))) * F.lit(float(weight / std))
    return data.select(
        F.col("CustomerID").cast("int").alias("CustomerID"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("churn_probability"),
        "churned_next_90d",
    )


# Probabilistic lifetime value


def purchase_histories(tx: DataFrame, reference: datetime.datetime | None = None) -> DataFrame:
    """Per identified customer, from dated clean lines up to ``reference``.

    invoices (n), repeat purchases (x = n - 1), days from the first purchase
    to the last (t_x) and to the reference date (age), mean invoice spend and
    the sample variance of invoice spend. Lines are reduced to invoices first.
    """
    dated = tx.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
    if reference is not None:
        dated = dated.where(F.col("InvoiceDate") <= timestamp_ntz_literal(reference))
    # Invoices are read twice (reference date and histories): write them once.
    invoices = (
        dated.groupBy("CustomerID", "InvoiceNo")
        .agg(F.min("InvoiceDate").alias("at"), F.max("InvoiceDate").alias("until"), money_sum("TotalPrice").alias("spend"))
        .checkpoint(eager=True)
    )
    if reference is None:
        ref = timestamp_ntz_literal(invoices.agg(F.max("until")).first()[0])
    else:
        ref = timestamp_ntz_literal(reference)
    per_customer = invoices.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.avg("spend").alias("mean_spend"),
        F.var_samp("spend").alias("var_spend"),
    )
    return per_customer.select(
        "CustomerID",
        "n",
        (F.col("n") - 1).alias("x"),
        days_between("first", "last").cast("double").alias("t_x"),
        days_between("first", ref).cast("double").alias("age"),
        "mean_spend",
        "var_spend",
    )


def log_gamma(z: np.ndarray) -> np.ndarray:
    """ln Gamma(z) for positive arrays: recurrence up to z >= 7, then Stirling's series."""
    z = np.array(z, dtype=float)
    acc = np.zeros_like(z)
    small = z < 7.0
    while small.any():
        acc[small] -= np.log(z[small])
        z[small] += 1.0
        small = z < 7.0
    inv2 = 1.0 / (z * z)
    series = (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 / 1680))) / z
    return acc + (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series


def bgnbd_log_likelihood(x, t_x, age, r, alpha, a, b) -> np.ndarray:
    """Per-customer BG/NBD log-likelihood (Fader, Hardie and Lee, 2005)."""
    a1 = log_gamma(r + x) - log_gamma(np.full_like(x, r)) + r * np.log(alpha)
    a2 = log_gamma(np.full_like(x, a + b)) + log_gamma(b + x) - log_gamma(np.full_like(x, b)) - log_gamma(a + b + x)
    a3 = -(r + x) * np.log(alpha + age)
    with np.errstate(divide="ignore", invalid="ignore"):
        a4 = np.where(x > 0, np.log(a) - np.log(np.maximum(b + x - 1, 1e-300)) - (r + x) * np.log(alpha + t_x), -np.inf)
    return a1 + a2 + np.logaddexp(a3, a4)


def _log_likelihoods(groups: DataFrame, points: list[tuple[float, float, float, float]]) -> list[float]:
    """Total log-likelihood at each parameter point, in one distributed pass."""

    def partial(batches):
        for pdf in batches:
            x = pdf["x"].to_numpy(float)
            t_x = pdf["t_x"].to_numpy(float)
            age = pdf["age"].to_numpy(float)
            w = pdf["customers"].to_numpy(float)
            sums = [float(np.sum(w * bgnbd_log_likelihood(x, t_x, age, *pt))) for pt in points]
            yield pd.DataFrame({"point": range(len(points)), "ll": sums})

    totals = groups.mapInPandas(partial, "point long, ll double").groupBy("point").agg(F.sum("ll").alias("ll"))
    got = {int(r["point"]): float(r["ll"]) for r in totals.collect()}
    return [got.get(i, float("-inf")) for i in range(len(points))]


def fit_bgnbd(histories: DataFrame, tolerance: float = 1e-3, max_rounds: int = 200) -> dict[str, float]:
    """Maximum-likelihood BG/NBD parameters (r, alpha, a, b).

    Customers are grouped by (x, t_x, age) first, so each evaluation reads
    one row per distinct history. A pattern search in log-parameter space
    evaluates the current point and its eight neighbours in one Spark job per
    round, halving the step when no neighbour improves. Raises if that has not
    narrowed the parameters down to ``tolerance`` after ``max_rounds``.
    """
    groups = (
        histories.where(F.col("age") > 0)
        .groupBy("x", "t_x", "age")
        .agg(F.count(F.lit(1)).alias("customers"))
        .checkpoint(eager=True)
    )
    start = groups.agg((F.sum(F.col("x") * F.col("customers")) / F.sum(F.col("age") * F.col("customers")))).first()[0]
    theta = np.log([1.0, 1.0 / max(start or 1e-3, 1e-6), 1.0, 1.0])
    step = 1.0
    best = _log_likelihoods(groups, [tuple(np.exp(theta))])[0]
    for _ in range(max_rounds):
        if step < tolerance:
            break
        moves = [theta + d * step * e for e in np.eye(4) for d in (1.0, -1.0)]
        values = _log_likelihoods(groups, [tuple(np.exp(m)) for m in moves])
        i = int(np.argmax(values))
        if values[i] > best + 1e-9:
            theta, best = moves[i], values[i]
        else:
            step /= 2.0
    if step >= tolerance:
        raise RuntimeError(f"no stable purchase model after {max_rounds} rounds; parameters still move by {step:g}")
    r, alpha, a, b = (float(v) for v in np.exp(theta))
    return {"r": r, "alpha": alpha, "a": a, "b": b, "log_likelihood": best}


def fit_spend(histories: DataFrame) -> dict[str, float]:
    """Gamma-gamma spend model as a credibility weight: (n * mean + k * mu) / (n + k).

    mu is the mean invoice spend; k is the ratio of the mean within-customer
    variance to the between-customer variance of mean spend, from one pass.
    """
    g = histories.agg(
        (F.sum(F.col("mean_spend") * F.col("n")) / F.sum("n")).alias("mu"),
        F.avg(F.when(F.col("n") >= 2, F.col("var_spend"))).alias("within"),
        F.var_pop("mean_spend").alias("between_raw"),
        F.avg(1.0 / F.col("n")).alias("inv_n"),
    ).first()
    within = g["within"] or 0.0
    between = (g["between_raw"] or 0.0) - within * (g["inv_n"] or 0.0)
    return {"mu": g["mu"] or 0.0, "k": (within / between) if between > 0 else float("inf")}


def score_purchase_and_spend(
    histories: DataFrame, purchases: dict[str, float], spend: dict[str, float], horizon_days: int = 365
) -> DataFrame:
    """Expected purchases, spend and value over the horizon for every customer.

    Expected purchases = P(alive) x posterior purchase rate x horizon, where
    P(alive) = 1 / (1 + [x > 0] a / (b + x - 1) ((alpha + age) / (alpha + t_x))^(r + x)).
    Dropout during the horizon itself is not discounted.
    """
    r, alpha, a, b = (F.lit(purchases[k]) for k in ("r", "alpha", "a", "b"))
    x, t_x, age = F.col("x").cast("double"), F.col("t_x"), F.col("age")
    odds = F.when(
        x > 0, a / (b + x - F.lit(1.0)) * F.exp((r + x) * (F.log(alpha + age) - F.log(alpha + t_x)))
    ).otherwise(F.lit(0.0))
    alive = F.lit(1.0) / (F.lit(1.0) + odds)
    rate = (r + x) / (alpha + age)
    expected = alive * rate * F.lit(float(horizon_days))
    if spend["k"] == float("inf"):
        value = F.lit(spend["mu"])
    else:
        k = F.lit(spend["k"])
        value = (F.col("n") * F.col("mean_spend") + k * F.lit(spend["mu"])) / (F.col("n") + k)
    return histories.select(
        F.col("CustomerID").cast("int").alias("CustomerID"),
        F.col("x").cast("long").alias("repeat_purchases"),
        F.col("t_x").cast("long").alias("t_x_days"),
        F.col("age").cast("long").alias("age_days"),
        alive.alias("p_alive"),
        expected.alias("expected_purchases"),
        value.alias("expected_spend"),
        (expected * value).alias("predicted_clv"),
    )


def probabilistic_clv(tx: DataFrame, horizon_days: int = 365, reference: datetime.datetime | None = None) -> DataFrame:
    """Model-based lifetime value per customer over ``horizon_days``.

    Replaces the fixed 12-month heuristic with fitted purchase-rate and spend
    distributions: customers with little history are pulled toward the
    population, customers with long histories keep their own figures.
    """
    histories = purchase_histories(tx, reference).checkpoint(eager=True)
    return score_purchase_and_spend(histories, fit_bgnbd(histories), fit_spend(histories), horizon_days)
