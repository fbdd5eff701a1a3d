"""Approximate queries against brute-force answers, within their stated error."""

import math

from pyspark.sql import functions as F

from basketlens.plans import jobs

from helpers import data_root


def test_approx_customers_by_country_within_five_percent(spark):
    data = f"{data_root()}/sf0.01"
    got = {r["Country"]: r["approx_customers"] for r in jobs.approx_customers_by_country(spark, data).collect()}
    exact = {
        r["Country"]: r["n"]
        for r in jobs.clean_lines(spark, data).groupBy("Country").agg(F.count_distinct("CustomerID").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, country


def test_approx_clv_percentiles_land_near_their_rank(spark):
    data = f"{data_root()}/sf0.01"
    values = sorted(r[0] for r in jobs.master(spark, data).select("Predicted_CLV").collect())
    n = len(values)
    for r in jobs.approx_clv_percentiles(spark, data).collect():
        target = math.ceil(r["percentile"] * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_approx_rfm_scores_within_allowed_error(spark):
    data = f"{data_root()}/sf0.01"
    base = {r["CustomerID"]: r for r in jobs.rfm_base(spark, data).collect()}
    got = {r["CustomerID"]: r for r in jobs.approx_rfm_scores(spark, data).collect()}
    assert got.keys() == base.keys()
    n = len(base)
    q, rem = divmod(n, 5)
    bounds, start = [], 0
    for t in range(5):
        size = q + (1 if t < rem else 0)
        bounds.append((start, start + size))
        start += size

    def nulls_last(v, descending=False):
        return (v is None, -v if (descending and v is not None) else v)

    def cid_key(c):
        return (c is None, c if c is not None else 0)

    metrics = {
        "R_Score": lambda c: (nulls_last(base[c]["Recency"], True), cid_key(c)),
        "F_Score": lambda c: (nulls_last(base[c]["Frequency"]), cid_key(c)),
        "M_Score": lambda c: (nulls_last(base[c]["Monetary"]), cid_key(c)),
    }
    column = {"R_Score": "Recency", "F_Score": "Frequency", "M_Score": "Monetary"}
    for score, key in metrics.items():
        order = sorted(base, key=key)
        in_tile = [{base[order[p]][column[score]] for p in range(lo, hi)} for lo, hi in bounds]
        by_value = {}
        for pos, c in enumerate(order):
            s = got[c][score]
            lo, hi = bounds[s - 1]
            value = base[c][column[score]]
            assert (lo - 0.01 * n <= pos < hi + 0.01 * n) or value in in_tile[s - 1], (score, c)
            by_value.setdefault(value, set()).add(s)
        assert all(len(v) == 1 for v in by_value.values())
