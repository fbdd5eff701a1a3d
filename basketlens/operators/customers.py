"""Customer tables: tenure, lifetime value, churn and the master table.

Everything here is computed from one scored customer profile, produced by a
single aggregation over the clean lines followed by the three tilings. The
tenure, CLV, churn and master tables are projections of that profile rather
than joins between stored stage tables, so no customer-sized join shuffles.

Customer tables keyed by id drop the NULL-id customer, as an inner join on
CustomerID would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import money_mean, money_sum, percent, round_half_up
from basketlens.operators.rfm import (
    RFM_BASE_COLUMNS,
    RFM_CTES,
    SCORE_COLUMNS,
    add_segments,
    customer_activity,
    days_between,
    score_activity,
    with_recency,
)
from basketlens.schemas import MASTER_COLUMNS

CHURNED = "Churned"
ACTIVE = "Active"


def customer_profile(
    tx: DataFrame,
    tiles: int = 5,
    partitions: int | None = None,
    first: str = "InvoiceDate",
    last: str = "InvoiceDate",
) -> DataFrame:
    """Every per-customer figure in one checkpointed frame, NULL id included.

    Columns: CustomerID, FirstPurchase, LastPurchase, Frequency, Monetary,
    R_Score, F_Score, M_Score, Recency, Tenure_Days, RFM_Segment_Code, Segment.
    ``tx`` may be clean lines or an invoice-level table (see
    :func:`invoice_summary`), whose time columns are named by ``first`` and
    ``last``.
    """
    scored = score_activity(customer_activity(tx, first, last), tiles, partitions)
    return add_segments(scored.withColumn("Tenure_Days", days_between("FirstPurchase", "LastPurchase")))


def invoice_summary(tx: DataFrame, by: tuple[str, ...] = ("Country",), also: tuple[Column, ...] = ()) -> DataFrame:
    """Clean lines reduced to one row per (``by``, CustomerID, InvoiceNo), written once.

    Carries TotalPrice (the exact revenue of those lines) and FirstPurchase
    and LastPurchase (their first and last times), and what ``also`` aggregates. Both the customer profile
    and line measures grouped by ``by`` give the same answers from this
    table as from the lines, so a job needing both scans the lines once.
    """
    return (
        tx.groupBy(*by, "CustomerID", "InvoiceNo")
        .agg(
            money_sum("TotalPrice").alias("TotalPrice"),
            F.min("InvoiceDate").alias("FirstPurchase"),
            F.max("InvoiceDate").alias("LastPurchase"),
            *also,
        )
        .checkpoint(eager=True)
    )


def customer_tenure(tx: DataFrame) -> DataFrame:
    """Per customer: first and last purchase and the calendar days between them."""
    activity = customer_activity(tx)
    return activity.select(
        "CustomerID",
        "FirstPurchase",
        "LastPurchase",
        days_between("FirstPurchase", "LastPurchase").alias("Tenure_Days"),
    )


def avg_repeat_tenure(tenure: DataFrame) -> DataFrame:
    """One row: mean Tenure_Days of customers with tenure above 0, unrounded."""
    return tenure.where(F.col("Tenure_Days") > 0).agg(
        F.avg("Tenure_Days").cast("double").alias("avg_tenure_days")
    )


def _identified(profile: DataFrame) -> DataFrame:
    return profile.where(F.col("CustomerID").isNotNull())


def clv_columns(lifespan_months: int = 12, min_tenure_days: int = 30) -> dict:
    """AOV, Monthly_Purchase_Rate and Predicted_CLV from Monetary, Frequency and Tenure_Days.

    months = max(Tenure_Days, floor) / 30 with a NULL tenure counted as 0.
    Predicted_CLV multiplies the unrounded factors in the order
    (Monetary / Frequency) x (Frequency / months) x lifespan.
    """
    months = F.greatest(F.coalesce(F.col("Tenure_Days"), F.lit(0)), F.lit(min_tenure_days)).cast(
        "double"
    ) / F.lit(30.0)
    aov = F.col("Monetary") / F.col("Frequency").cast("double")
    rate = F.col("Frequency").cast("double") / months
    return {
        "AOV": round_half_up(aov, 2),
        "Monthly_Purchase_Rate": round_half_up(rate, 4),
        "Estimated_Lifespan_Months": F.lit(lifespan_months).cast("int"),
        "Predicted_CLV": round_half_up(aov * rate * F.lit(float(lifespan_months)), 2),
    }


def customer_clv(profile: DataFrame, lifespan_months: int = 12, min_tenure_days: int = 30) -> DataFrame:
    """Per identified customer: historical and 12-month predicted lifetime value."""
    c = clv_columns(lifespan_months, min_tenure_days)
    return _identified(profile).select(
        "CustomerID",
        "Recency",
        "Frequency",
        F.col("Monetary").alias("Historical_CLV"),
        "Tenure_Days",
        c["AOV"].alias("AOV"),
        c["Monthly_Purchase_Rate"].alias("Monthly_Purchase_Rate"),
        c["Estimated_Lifespan_Months"].alias("Estimated_Lifespan_Months"),
        c["Predicted_CLV"].alias("Predicted_CLV"),
        "Segment",
    )


def clv_by_segment(clv: DataFrame) -> DataFrame:
    """Per segment: customers and mean/total lifetime values (2 places); by total, descending."""
    return (
        clv.groupBy("Segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            round_half_up(money_mean("Historical_CLV"), 2).alias("avg_historical_clv"),
            round_half_up(money_mean("Predicted_CLV"), 2).alias("avg_predicted_clv"),
            round_half_up(money_sum("Predicted_CLV"), 2).alias("total_predicted_clv"),
        )
        .orderBy(F.col("total_predicted_clv").desc_nulls_last(), F.col("Segment").asc_nulls_last())
    )


def top_customers_by_clv(clv: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest Predicted_CLV, ties by CustomerID; rank 1..n."""
    order = [F.col("Predicted_CLV").desc_nulls_last(), F.col("CustomerID").asc_nulls_last()]
    top = clv.orderBy(*order).limit(n)
    # The window runs over the n rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "CustomerID",
        "Segment",
        "Historical_CLV",
        "Predicted_CLV",
    )


def churn_flag(threshold_days: int = 90):
    """'Churned' when Recency is strictly above the threshold, else 'Active' (NULL too)."""
    return F.when(F.col("Recency") > F.lit(threshold_days), F.lit(CHURNED)).otherwise(F.lit(ACTIVE))


def churn_status(profile: DataFrame, threshold_days: int = 90) -> DataFrame:
    """Per identified customer: Recency, Frequency, Monetary, Segment and Churn_Status."""
    return _identified(profile).select(
        *RFM_BASE_COLUMNS, "Segment", churn_flag(threshold_days).alias("Churn_Status")
    )


def churn_summary(churn: DataFrame) -> DataFrame:
    """Per status: customers, their percentage of all customers and their spend (2 places)."""
    grouped = churn.groupBy("Churn_Status").agg(
        F.count(F.lit(1)).alias("customers"),
        round_half_up(money_sum("Monetary"), 2).alias("total_monetary"),
    )
    # The window spans the (at most two) status rows.
    everyone = F.sum("customers").over(Window.partitionBy())
    return grouped.select(
        "Churn_Status",
        "customers",
        round_half_up(percent("customers", everyone), 2).alias("percentage"),
        "total_monetary",
    )


def churn_by_segment(churn: DataFrame) -> DataFrame:
    """Per segment: customers, churned customers and churn percentage; by percentage, descending."""
    grouped = churn.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("Churn_Status") == F.lit(CHURNED)).alias("churned_customers"),
    )
    return grouped.select(
        "Segment",
        "total_customers",
        "churned_customers",
        round_half_up(percent("churned_customers", "total_customers"), 2).alias("churn_rate_pct"),
    ).orderBy(F.col("churn_rate_pct").desc_nulls_last(), F.col("Segment").asc_nulls_last())


def customer_master(
    profile: DataFrame,
    lifespan_months: int = 12,
    min_tenure_days: int = 30,
    threshold_days: int = 90,
) -> DataFrame:
    """The 14-column master table: one row per identified customer.

    Scores are those computed with the NULL-id customer present.
    """
    c = clv_columns(lifespan_months, min_tenure_days)
    return _identified(profile).select(
        *RFM_BASE_COLUMNS,
        *SCORE_COLUMNS,
        "RFM_Segment_Code",
        "Segment",
        c["AOV"].alias("AOV"),
        c["Monthly_Purchase_Rate"].alias("Monthly_Purchase_Rate"),
        c["Predicted_CLV"].alias("Predicted_CLV"),
        "Tenure_Days",
        churn_flag(threshold_days).alias("Churn_Status"),
    )


def customer_figures(
    tx: DataFrame,
    lifespan_months: int = 12,
    min_tenure_days: int = 30,
    threshold_days: int = 90,
    first: str = "InvoiceDate",
    last: str = "InvoiceDate",
) -> DataFrame:
    """The master table without scores and segments, which need three sorts of all customers.

    Enough for measures and reports that use neither. ``tx``, ``first`` and
    ``last`` are those of :func:`customer_profile`.
    """
    activity = with_recency(customer_activity(tx, first, last).checkpoint(eager=True))
    figures = activity.withColumn("Tenure_Days", days_between("FirstPurchase", "LastPurchase"))
    c = clv_columns(lifespan_months, min_tenure_days)
    return _identified(figures).select(
        *RFM_BASE_COLUMNS,
        c["Predicted_CLV"].alias("Predicted_CLV"),
        "Tenure_Days",
        churn_flag(threshold_days).alias("Churn_Status"),
    )


def master_from_lines(tx: DataFrame, **params) -> DataFrame:
    """The master table straight from clean lines."""
    tiles = params.pop("tiles", 5)
    return customer_master(customer_profile(tx, tiles), **params).select(*MASTER_COLUMNS)


# Equivalent SQL (DuckDB), built on the RFM common table expressions.
_MONTHS_SQL = "(CAST(GREATEST(COALESCE(Tenure_Days, 0), 30) AS DOUBLE) / 30.0::DOUBLE)"
_AOV_SQL = "(Monetary / CAST(Frequency AS DOUBLE))"
_RATE_SQL = f"(CAST(Frequency AS DOUBLE) / {_MONTHS_SQL})"

CUSTOMER_CTES = f"""{RFM_CTES},
tenure AS (
  SELECT CustomerID, FirstPurchase, LastPurchase,
         CAST(CAST(LastPurchase AS DATE) - CAST(FirstPurchase AS DATE) AS BIGINT) AS Tenure_Days
  FROM base),
clv AS (
  SELECT s.CustomerID, s.Recency, s.Frequency, s.Monetary AS Historical_CLV, t.Tenure_Days,
         FLOOR({_AOV_SQL} * 100 + 0.5) / 100 AS AOV,
         FLOOR({_RATE_SQL} * 10000 + 0.5) / 10000 AS Monthly_Purchase_Rate,
         CAST(12 AS INTEGER) AS Estimated_Lifespan_Months,
         FLOOR({_AOV_SQL} * {_RATE_SQL} * 12.0::DOUBLE * 100 + 0.5) / 100 AS Predicted_CLV,
         s.Segment
  FROM segmented s JOIN tenure t ON s.CustomerID = t.CustomerID),
churn AS (
  SELECT CustomerID, Recency, Frequency, Monetary, Segment,
         CASE WHEN Recency > 90 THEN 'Churned' ELSE 'Active' END AS Churn_Status
  FROM segmented WHERE CustomerID IS NOT NULL),
master AS (
  SELECT s.CustomerID, s.Recency, s.Frequency, s.Monetary, s.R_Score, s.F_Score, s.M_Score,
         s.RFM_Segment_Code, s.Segment, c.AOV, c.Monthly_Purchase_Rate, c.Predicted_CLV,
         c.Tenure_Days, h.Churn_Status
  FROM segmented s JOIN clv c ON s.CustomerID = c.CustomerID
  JOIN churn h ON s.CustomerID = h.CustomerID)"""

CUSTOMER_TENURE_SQL = f"WITH {CUSTOMER_CTES}\nSELECT * FROM tenure"

AVG_REPEAT_TENURE_SQL = (
    f"WITH {CUSTOMER_CTES}\nSELECT AVG(Tenure_Days)::DOUBLE AS avg_tenure_days FROM tenure WHERE Tenure_Days > 0"
)

CUSTOMER_CLV_SQL = f"WITH {CUSTOMER_CTES}\nSELECT * FROM clv"

CLV_BY_SEGMENT_SQL = f"""WITH {CUSTOMER_CTES}
SELECT Segment, COUNT(*) AS customers,
  FLOOR(CAST(SUM(CAST(Historical_CLV AS DECIMAL(18,4))) AS DOUBLE) / COUNT(*) * 100 + 0.5) / 100 AS avg_historical_clv,
  FLOOR(CAST(SUM(CAST(Predicted_CLV AS DECIMAL(18,4))) AS DOUBLE) / COUNT(*) * 100 + 0.5) / 100 AS avg_predicted_clv,
  FLOOR(CAST(SUM(CAST(Predicted_CLV AS DECIMAL(18,4))) AS DOUBLE) * 100 + 0.5) / 100 AS total_predicted_clv
FROM clv GROUP BY Segment ORDER BY total_predicted_clv DESC NULLS LAST, Segment ASC NULLS LAST"""

TOP_CUSTOMERS_BY_CLV_SQL = f"""WITH {CUSTOMER_CTES}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY Predicted_CLV DESC NULLS LAST, CustomerID ASC NULLS LAST) AS INTEGER) AS rank,
       CustomerID, Segment, Historical_CLV, Predicted_CLV
FROM clv ORDER BY Predicted_CLV DESC NULLS LAST, CustomerID ASC NULLS LAST LIMIT 10"""

CHURN_STATUS_SQL = f"WITH {CUSTOMER_CTES}\nSELECT * FROM churn"

CHURN_SUMMARY_SQL = f"""WITH {CUSTOMER_CTES}
SELECT Churn_Status, COUNT(*) AS customers,
  FLOOR(100.0::DOUBLE * COUNT(*) / (SELECT COUNT(*) FROM churn) * 100 + 0.5) / 100 AS percentage,
  FLOOR(CAST(SUM(CAST(Monetary AS DECIMAL(18,4))) AS DOUBLE) * 100 + 0.5) / 100 AS total_monetary
FROM churn GROUP BY Churn_Status"""

CHURN_BY_SEGMENT_SQL = f"""WITH {CUSTOMER_CTES}
SELECT Segment, COUNT(*) AS total_customers,
  CAST(COUNT(*) FILTER (WHERE Churn_Status = 'Churned') AS BIGINT) AS churned_customers,
  FLOOR(100.0::DOUBLE * COUNT(*) FILTER (WHERE Churn_Status = 'Churned') / COUNT(*) * 100 + 0.5) / 100 AS churn_rate_pct
FROM churn GROUP BY Segment ORDER BY churn_rate_pct DESC NULLS LAST, Segment ASC NULLS LAST"""

CUSTOMER_MASTER_SQL = f"WITH {CUSTOMER_CTES}\nSELECT * FROM master"

UPSERT_CUSTOMER_MASTER_SQL = f"""WITH {CUSTOMER_CTES},
d AS (SELECT MAX(InvoiceDate) AS d FROM clean)
SELECT m.*, d.d AS snapshot_at FROM master m, d
UNION ALL
SELECT CAST(CustomerID AS INTEGER) AS CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
       RFM_Segment_Code, Segment, AOV, Monthly_Purchase_Rate, Predicted_CLV, Tenure_Days, Churn_Status, snapshot_at
FROM customer_snapshot s WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.CustomerID = s.CustomerID)"""

SEGMENT_MIGRATION_SQL = f"""WITH {CUSTOMER_CTES}
SELECT s.Segment AS previous_segment, m.Segment AS current_segment,
       s.Churn_Status AS previous_status, m.Churn_Status AS current_status,
       CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(CAST(s.Monetary AS DECIMAL(18,4))) AS DOUBLE) AS previous_monetary,
       CAST(SUM(CAST(m.Monetary AS DECIMAL(18,4))) AS DOUBLE) AS current_monetary
FROM customer_snapshot s FULL OUTER JOIN master m ON s.CustomerID = m.CustomerID
GROUP BY 1, 2, 3, 4"""


def segment_migration(snapshot: DataFrame, master: DataFrame) -> DataFrame:
    """Transitions between a stored earlier master and the current one.

    One row per (previous segment, current segment, previous status, current
    status) over the union of both tables' customers; a side where the
    customer is absent gives NULLs. A full outer join on the customer key,
    then one aggregation.
    """
    prev = snapshot.select(
        F.col("CustomerID").cast("long").alias("CustomerID"),
        F.col("Segment").alias("previous_segment"),
        F.col("Churn_Status").alias("previous_status"),
        F.col("Monetary").alias("previous_m"),
    )
    cur = master.select(
        F.col("CustomerID").cast("long").alias("CustomerID"),
        F.col("Segment").alias("current_segment"),
        F.col("Churn_Status").alias("current_status"),
        F.col("Monetary").alias("current_m"),
    )
    return (
        prev.join(cur, "CustomerID", "full")
        .groupBy("previous_segment", "current_segment", "previous_status", "current_status")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            money_sum("previous_m").alias("previous_monetary"),
            money_sum("current_m").alias("current_monetary"),
        )
    )
