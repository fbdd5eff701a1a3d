import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators.tiling import approx_tiles, exact_tiles


def _compare(spark, values, tiles=5, partitions=3):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long")
    order = [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_last()]
    got = {r["k"]: r["t"] for r in exact_tiles(df, order, "t", tiles, partitions).collect()}
    want = {r["k"]: r["t"] for r in df.select("k", F.ntile(tiles).over(Window.orderBy(*order)).alias("t")).collect()}
    assert got == want


@pytest.mark.parametrize("n", [1, 3, 5, 7, 53])
def test_small_counts(spark, n):
    _compare(spark, [i % 3 for i in range(n)])


def test_heavy_ties_and_nulls(spark):
    values = [1] * 400 + [None] * 37 + [2] * 5 + list(range(100))
    _compare(spark, values, partitions=8)


def test_sizes_for_4338_rows(spark):
    df = spark.range(4338).select(F.col("id").alias("k"))
    t = exact_tiles(df, [F.col("k")], "t", 5)
    assert sorted(r[1] for r in t.groupBy("t").count().collect()) == [867, 867, 868, 868, 868]


def test_grouped_tiles_match_partitioned_ntile(spark):
    df = spark.range(3000).select(
        (F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 13).alias("v"), F.col("id").alias("k")
    )
    order = [F.col("v").asc(), F.col("k").asc()]
    got = exact_tiles(df, order, "t", 5, partitions=5, by=("g",))
    want = df.withColumn("w", F.ntile(5).over(Window.partitionBy("g").orderBy(*order)))
    assert got.join(want, ["g", "v", "k"]).where("t != w").count() == 0


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=60), st.integers(1, 6))
def test_any_values_and_partitions(spark, values, partitions):
    _compare(spark, values, partitions=partitions)


def test_approx_tiles_meet_the_allowed_error(spark):
    # Heavily tied values, as frequencies are: most customers bought once or twice.
    values = [1] * 900 + [2] * 400 + [3] * 200 + list(range(4, 504))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v long")
    got = {r["k"]: (r["v"], r["s"]) for r in approx_tiles(df, {"s": F.col("v")}).collect()}
    n = len(values)
    order = sorted(range(n), key=lambda i: (values[i], i))
    q, r = divmod(n, 5)
    bounds, start = [], 0
    for t in range(5):
        size = q + (1 if t < r else 0)
        bounds.append((start, start + size))
        start += size
    values_in = [{values[order[p]] for p in range(lo, hi)} for lo, hi in bounds]
    for pos, i in enumerate(order):
        v, s = got[i]
        lo, hi = bounds[s - 1]
        assert (lo - 0.01 * n <= pos < hi + 0.01 * n) or v in values_in[s - 1]
    by_value = {}
    for v, s in got.values():
        by_value.setdefault(v, set()).add(s)
    assert all(len(s) == 1 for s in by_value.values())
