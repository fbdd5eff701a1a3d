"""Groups of customers found in the data, to compare with the fixed segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 9
#: Fits from different starting points, of which the tightest is kept.
STARTS = 3


def customer_clusters(segmented: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Customers grouped by how alike their recency, frequency and spend are.

    The logarithms of the three values are scaled to mean 0 and standard
    deviation 1, and grouped by k-means. ``cluster`` counts from the group
    with the highest mean spend; ``distance`` is that from the group's mean point.
    Equal customers share a group; with no more than ``groups`` different ones,
    each forms a group. Customers without an id or a recency are left out.
    """
    logs = [F.log1p(F.col("Recency").cast("double")), F.log(F.col("Frequency").cast("double")), F.log("Monetary")]
    known = segmented.where(F.col("CustomerID").isNotNull() & F.col("Recency").isNotNull())
    values = known.select("CustomerID", "Segment", "Monetary", *[x.alias(f"x{i}") for i, x in enumerate(logs)])
    values = values.checkpoint(eager=True)
    scales = values.agg(*[f(f"x{i}") for i in range(3) for f in (F.avg, F.stddev_pop)]).first()
    # The deviation of equal values may be a rounding error instead of 0.
    scaled = [
        (F.col(f"x{i}") - mean) / F.lit(deviation) if deviation and deviation > 1e-9 else F.lit(0.0)
        for i, (mean, deviation) in enumerate(zip(scales[::2], scales[1::2], strict=True))
    ]
    points = values.select("CustomerID", "Segment", "Monetary", F.array(*scaled).alias("point"))
    different = points.select("point").distinct().limit(groups + 1).count()
    if different <= groups:
        labels = points.select("point").distinct().withColumn("label", F.row_number().over(Window.partitionBy().orderBy("point")))
        found = points.join(labels, "point")
    else:
        vectors = points.withColumn("features", array_to_vector("point")).checkpoint(eager=True)
        fits = [
            KMeans(k=groups, seed=seed, maxIter=300, tol=1e-6, predictionCol="label").fit(vectors) for seed in range(STARTS)
        ]
        found = min(fits, key=lambda fit: fit.summary.trainingCost).transform(vectors).drop("features")
    found = found.checkpoint(eager=True)
    centres = found.groupBy("label").agg(
        F.array(*[F.avg(F.col("point")[i]) for i in range(3)]).alias("centre"), F.avg("Monetary").alias("spend")
    )
    # One row for each group.
    centres = centres.withColumn("cluster", F.row_number().over(Window.partitionBy().orderBy(F.desc("spend"), "label")))
    squares = F.transform(F.arrays_zip("point", "centre"), lambda p: F.pow(p["point"] - p["centre"], F.lit(2.0)))
    distance = F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))
    return found.join(F.broadcast(centres), "label").select("CustomerID", "Segment", "cluster", distance.alias("distance"))
