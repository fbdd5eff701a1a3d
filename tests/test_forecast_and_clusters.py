"""Revenue forecasts against what came, and customer groups against their own definition."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlens.operators import clusters, forecast
from basketlens.plans import jobs

from helpers import data_root, rows_of

LINES = "Country string, InvoiceDate timestamp_ntz, TotalPrice double"


def test_forecasts_are_as_good_as_recent_means_and_bands_hold(spark):
    tx = jobs.clean_lines(spark, f"{data_root()}/sf0.01")
    found = forecast.revenue_forecast(tx).toPandas()
    assert ((0 <= found.lower) & (found.lower <= found.forecast) & (found.forecast <= found.upper)).all()
    test = found[found.run == "test"]
    months = tx.groupBy("Country", F.trunc("InvoiceDate", "month").alias("month")).agg(F.sum("TotalPrice").alias("revenue")).toPandas()
    before = [(pd.Timestamp(test.month.min()) - pd.DateOffset(months=k)).date() for k in (1, 2, 3)]
    mean = months[months.month.isin(before)].groupby("Country").revenue.sum() / 3
    naive = test.Country.map(mean).fillna(0.0)
    assert (test.forecast - test.actual).abs().sum() <= 1.2 * (naive - test.actual).abs().sum()
    assert ((test.lower <= test.actual) & (test.actual <= test.upper)).mean() >= 0.6
    assert (test.upper - test.lower).sum() <= 2 * test.actual.sum()


def test_later_months_do_not_shape_a_forecast(spark):
    line = lambda country, month, amount: (country, datetime.datetime(2021, month, 5), float(amount))
    known = [line(c, m, 100 + m) for c in ("a", None) for m in range(1, 7)]
    one, other = ([*known, *[line("a", m, x) for m in range(7, 11)], line("new", 8, 5)] for x in (1, 9000))
    runs = [forecast.revenue_forecast(spark.createDataFrame(lines, LINES)).where("run = 'test'") for lines in (one, other)]
    first, second = (rows_of(run.drop("actual")) for run in runs)
    # The latest month is October, so the test knows the months up to June.
    assert first == second and {r[1] for r in first} == {"a", None}
    assert {r[2].month for r in first} == {7, 8, 9}
    assert {r.actual for r in runs[1].where("Country IS NULL").collect()} == {0.0}
    assert forecast.revenue_forecast(spark.createDataFrame([], LINES)).isEmpty()


def test_seasons_are_followed_once_two_years_are_known():
    december = np.tile(np.r_[np.full(11, 100.0), 300.0], 3)
    values, _ = forecast.forecast_series(december[3:-1], 3)
    assert values[0] > 1.3 * values[1]


def test_groups_are_tight_and_customers_in_the_nearest(spark):
    data = f"{data_root()}/sf0.01"
    segmented = jobs.rfm_segments(spark, data).checkpoint()
    found = clusters.customer_clusters(segmented).toPandas().set_index("CustomerID")
    base = segmented.where("CustomerID IS NOT NULL AND Recency IS NOT NULL").toPandas().set_index("CustomerID").loc[found.index]
    points = np.c_[np.log1p(base.Recency.astype(float)), np.log(base.Frequency.astype(float)), np.log(base.Monetary)]
    points = (points - points.mean(0)) / points.std(0)
    group = found.cluster.to_numpy()
    means = np.array([points[group == g].mean(0) for g in range(1, 10)])
    apart = np.linalg.norm(points[:, None] - means, axis=2)
    own = apart[np.arange(len(points)), group - 1]
    assert found.distance.to_numpy() == pytest.approx(own)
    assert (own**2).sum() <= 0.2 * (points**2).sum()
    assert (apart.min(1) < own - 1e-9).mean() <= 0.001
    assert base.groupby(group).Monetary.mean().is_monotonic_decreasing


def test_few_different_customers_form_a_group_each(spark):
    rows = [(1, "A", 5, 1, 10.0), (2, "A", 5, 1, 10.0), (3, "B", 5, 2, 90.0), (None, "B", 5, 9, 1.0), (4, "B", None, 1, 1.0)]
    columns = "CustomerID int, Segment string, Recency bigint, Frequency bigint, Monetary double"
    segmented = spark.createDataFrame(rows, columns)
    assert rows_of(clusters.customer_clusters(segmented)) == [(1, "A", 2, 0.0), (2, "A", 2, 0.0), (3, "B", 1, 0.0)]
    assert clusters.customer_clusters(segmented.limit(0)).isEmpty()
