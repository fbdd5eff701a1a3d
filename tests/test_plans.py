"""The physical plans stay distributed, pruned and free of Python evaluation."""

import pytest

from basketlens.plans import jobs

from helpers import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_master_plan_has_no_window_or_python(spark):
    # Tiles come from range-partitioned sorts, not from a window over all customers.
    plan = _plan(jobs.customer_master(spark, f"{data_root()}/sf0.001"))
    assert "Window" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_measures_plan_has_no_python(spark):
    plan = _plan(jobs.sliced_measures(spark, f"{data_root()}/sf0.001"))
    assert "EvalPython" not in plan


def test_line_scan_reads_only_needed_columns(spark):
    df = jobs.monthly_revenue(spark, f"{data_root()}/sf0.001")
    df.explain()
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan" in line or "ReadSchema" in line]
    assert scan and all("Description" not in s and "StockCode" not in s for s in scan)


def test_tiling_never_uses_a_window(spark):
    from pyspark.sql import functions as F

    from basketlens.operators.tiling import exact_tiles

    df = spark.range(100).select(F.col("id").alias("k"))
    assert "Window" not in _plan(exact_tiles(df, [F.col("k")], "t"))


def test_counting_bad_amounts_reads_only_the_amounts(spark):
    plan = _plan(jobs.invalid_amount_count(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<Quantity:string,UnitPrice:string>" in plan


@pytest.mark.parametrize("job", [
    jobs.match_cancellations, jobs.monthly_segment_history, jobs.monthly_revenue_by_segment, jobs.reconcile, jobs.campaign_targets,
])
def test_lines_are_read_once(spark, monkeypatch, job):
    data, seen = f"{data_root()}/sf0.001", spark.sparkContext.accumulator(0)
    raw = jobs.raw_lines(spark, data)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(jobs, "raw_lines", lambda *_: raw.mapInArrow(count, raw.schema))
    job(spark, data).collect()
    assert seen.value == raw.count()


def test_full_refresh_has_no_pass_for_quality_alone(spark, monkeypatch):
    def separate(raw):
        raise AssertionError("the checks are counted while the raw copy is written")

    monkeypatch.setattr("basketlens.operators.quality.quality_report", separate)
    jobs.run_full_refresh(spark, f"{data_root()}/sf0.001")
    checks = {r["check"]: r["lines"] for r in spark.table("quality_report").collect()}
    assert checks["raw_lines"] == spark.table("raw_transactions").count()
    assert checks["clean_lines"] == spark.table("clean_transactions").count()


def test_summaries_without_scores_sort_no_customers(spark, monkeypatch):
    def tiles(*args):
        raise AssertionError("scores are not needed here")

    monkeypatch.setattr("basketlens.operators.rfm.exact_tiles", tiles)
    for job in (jobs.churn_summary, jobs.measures_by_country, jobs.table_profile, jobs.clv_distribution):
        job(spark, f"{data_root()}/sf0.001")
