"""Recency, frequency and spend per customer; scores and segments.

The "now" of the analysis is the latest clean invoice time, never the wall
clock. All per-customer figures come from one ``groupBy`` over the clean
lines (first and last purchase, distinct invoices, spend), which also serves
tenure. Spark plans the distinct count as two partial aggregations, first on
(customer, invoice) and then on the customer, so a customer with a large share
of all lines is pre-aggregated on every partition before the final shuffle.

A NULL CustomerID (text such as 'unknown') forms one customer of its own. It
takes a place in the tiles and in segment summaries; it drops out wherever
customers are joined by id.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import money_mean, money_sum, round_half_up
from basketlens.functions.segments import segment_case_sql, segment_code, segment_label
from basketlens.operators.cleaning import CLEAN_CTE
from basketlens.operators.tiling import approx_tiles, exact_tiles

RFM_BASE_COLUMNS = ("CustomerID", "Recency", "Frequency", "Monetary")
SCORE_COLUMNS = ("R_Score", "F_Score", "M_Score")


def reference_date(tx: DataFrame) -> DataFrame:
    """One row: the latest non-NULL InvoiceDate among clean lines, or NULL."""
    return tx.agg(F.max("InvoiceDate").alias("reference_date"))


def customer_activity(tx: DataFrame, first: str = "InvoiceDate", last: str = "InvoiceDate") -> DataFrame:
    """Per CustomerID (NULL included): FirstPurchase, LastPurchase, Frequency and Monetary.

    ``first`` and ``last`` name the time columns to take the minimum and
    maximum of: InvoiceDate on lines, or the first and last times of an
    invoice-level table.
    """
    return tx.groupBy("CustomerID").agg(
        F.min(first).alias("FirstPurchase"),
        F.max(last).alias("LastPurchase"),
        F.count_distinct("InvoiceNo").cast("long").alias("Frequency"),
        money_sum("TotalPrice").alias("Monetary"),
    )


def days_between(start: str | F.Column, end: str | F.Column) -> F.Column:
    """Calendar-day boundaries from ``start`` to ``end`` (23:59 to 00:01 is one day)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(F.to_date(e), F.to_date(s)).cast("long")


def with_recency(activity: DataFrame) -> DataFrame:
    """Add Recency: days from each customer's last purchase to the latest purchase of all.

    The reference date is a scalar subquery over the same frame, so no join or
    single-partition window is needed.
    """
    ref = activity.select(F.max("LastPurchase")).scalar()
    return activity.withColumn("Recency", days_between("LastPurchase", ref))


def rfm_base(tx: DataFrame) -> DataFrame:
    """Per customer: Recency (days), Frequency (distinct invoices) and Monetary (spend).

    The customer aggregate is read twice (for the reference date and for
    Recency), so it is written once instead of scanning the lines twice.
    """
    return with_recency(customer_activity(tx).checkpoint(eager=True)).select(*RFM_BASE_COLUMNS)


def score_orders():
    """Sort orders of the three tilings; each ends with CustomerID, NULL last."""
    cid = F.col("CustomerID").asc_nulls_last()
    return {
        "R_Score": [F.col("Recency").desc_nulls_last(), cid],
        "F_Score": [F.col("Frequency").asc_nulls_last(), cid],
        "M_Score": [F.col("Monetary").asc_nulls_last(), cid],
    }


def rfm_scores(base: DataFrame, tiles: int = 5, partitions: int | None = None) -> DataFrame:
    """``base`` plus R, F and M scores: equal-count tiles over all rows, 5 best.

    Recency sorts descending with NULL last, Frequency and Monetary ascending;
    ties break on CustomerID ascending, NULL last.
    """
    scored = base
    for out, order in score_orders().items():
        scored = exact_tiles(scored, order, out, tiles, partitions)
    return scored


def score_activity(activity: DataFrame, tiles: int = 5, partitions: int | None = None) -> DataFrame:
    """Scores straight from :func:`customer_activity`, then Recency.

    Recency descending equals the last purchase date ascending, so the
    recency tiling needs no reference date; the reference date is then read
    from the checkpointed result.
    """
    cid = F.col("CustomerID").asc_nulls_last()
    orders = dict(score_orders())
    orders["R_Score"] = [F.to_date("LastPurchase").asc_nulls_last(), cid]
    # Range sampling and the first sort both read the aggregate: compute it once.
    scored = kept = activity.persist(StorageLevel.MEMORY_AND_DISK)
    rows = kept.count()
    for out, order in orders.items():
        scored = exact_tiles(scored, order, out, tiles, partitions, rows=rows)
    kept.unpersist()
    return with_recency(scored)


def add_segments(scored: DataFrame) -> DataFrame:
    """Add RFM_Segment_Code (e.g. '455') and Segment (first matching rule)."""
    return scored.withColumns(
        {
            "RFM_Segment_Code": segment_code(*SCORE_COLUMNS),
            "Segment": segment_label(*SCORE_COLUMNS),
        }
    )


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Scored customers with their three-digit code and segment label."""
    return add_segments(scored.select(*RFM_BASE_COLUMNS, *SCORE_COLUMNS))


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: customers, mean and total spend (2 places); by total, descending."""
    return (
        segmented.groupBy("Segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            round_half_up(money_mean("Monetary"), 2).alias("avg_monetary"),
            round_half_up(money_sum("Monetary"), 2).alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("Segment").asc_nulls_last())
    )


def approx_rfm_scores(base: DataFrame, tiles: int = 5, accuracy: int = 10000) -> DataFrame:
    """Scores and segments from approximate cut values; equal values get equal scores.

    Costs two aggregations over the customers instead of three range sorts.
    ``base`` should be materialized, since it is read three times.
    """
    keys = {
        "R_Score": -F.col("Recency"),
        "F_Score": F.col("Frequency"),
        "M_Score": F.col("Monetary"),
    }
    scored = approx_tiles(base, keys, tiles, accuracy)
    return scored.select(
        "CustomerID", *SCORE_COLUMNS, segment_label(*SCORE_COLUMNS).alias("Segment")
    )


# Equivalent SQL (DuckDB), built on the clean table.
RFM_BASE_CTE = """base AS (
  SELECT CustomerID,
         CAST(CAST((SELECT MAX(InvoiceDate) FROM clean) AS DATE) - CAST(MAX(InvoiceDate) AS DATE) AS BIGINT) AS Recency,
         CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
         CAST(SUM(CAST(TotalPrice AS DECIMAL(18,4))) AS DOUBLE) AS Monetary,
         MIN(InvoiceDate) AS FirstPurchase, MAX(InvoiceDate) AS LastPurchase
  FROM clean GROUP BY CustomerID)"""

SCORED_CTE = """scored AS (
  SELECT *,
    CAST(NTILE(5) OVER (ORDER BY Recency DESC NULLS LAST, CustomerID ASC NULLS LAST) AS BIGINT) AS R_Score,
    CAST(NTILE(5) OVER (ORDER BY Frequency ASC NULLS LAST, CustomerID ASC NULLS LAST) AS BIGINT) AS F_Score,
    CAST(NTILE(5) OVER (ORDER BY Monetary ASC NULLS LAST, CustomerID ASC NULLS LAST) AS BIGINT) AS M_Score
  FROM base)"""

SEGMENTED_CTE = f"""segmented AS (
  SELECT *, CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Segment_Code,
         {segment_case_sql()} AS Segment
  FROM scored)"""

RFM_CTES = f"{CLEAN_CTE},\n{RFM_BASE_CTE},\n{SCORED_CTE},\n{SEGMENTED_CTE}"

REFERENCE_DATE_SQL = f"WITH {CLEAN_CTE} SELECT MAX(InvoiceDate) AS reference_date FROM clean"

RFM_BASE_SQL = f"WITH {CLEAN_CTE},\n{RFM_BASE_CTE}\nSELECT CustomerID, Recency, Frequency, Monetary FROM base"

RFM_SCORES_SQL = (
    f"WITH {CLEAN_CTE},\n{RFM_BASE_CTE},\n{SCORED_CTE}\n"
    "SELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score FROM scored"
)

RFM_SEGMENTS_SQL = (
    f"WITH {RFM_CTES}\nSELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, "
    "RFM_Segment_Code, Segment FROM segmented"
)

SEGMENT_SUMMARY_SQL = f"""WITH {RFM_CTES}
SELECT Segment, COUNT(*) AS customers,
       FLOOR(CAST(SUM(CAST(Monetary AS DECIMAL(18,4))) AS DOUBLE) / COUNT(Monetary) * 100 + 0.5) / 100 AS avg_monetary,
       FLOOR(CAST(SUM(CAST(Monetary AS DECIMAL(18,4))) AS DOUBLE) * 100 + 0.5) / 100 AS total_revenue
FROM segmented GROUP BY Segment
ORDER BY total_revenue DESC NULLS LAST, Segment ASC NULLS LAST"""
