"""Customer behaviour over time: cohorts, lifetimes and month-end segment history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import money_units, units_to_money
from basketlens.functions.segments import segment_case_sql, segment_label
from basketlens.operators.cleaning import CLEAN_CTE
from basketlens.operators.customers import CUSTOMER_CTES, churn_flag
from basketlens.operators.reports import invoice_month
from basketlens.operators.rfm import days_between, score_orders
from basketlens.operators.tiling import exact_tiles


def cohort_retention(tx: DataFrame) -> DataFrame:
    """Of each first-purchase month's customers, how many buy in each later month.

    Lines reduce to distinct (customer, month) activity first; the cohort of
    a customer is a window minimum over that customer's few monthly rows.
    Offsets run from 0 to the last month with any activity, empty ones
    included.
    """
    active = (
        tx.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
        .select("CustomerID", invoice_month().alias("month"))
        .distinct()
        .checkpoint(eager=True)
    )
    with_cohort = active.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("CustomerID"))
    ).withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
    hits = with_cohort.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = hits.where(F.col("month_offset") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    last = active.agg(F.max("month")).scalar()
    span = F.months_between(last, F.col("cohort_month")).cast("int")
    grid = sizes.select("cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), span)).alias("month_offset"))
    return grid.join(hits, ["cohort_month", "month_offset"], "left").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        (F.coalesce("active_customers", F.lit(0)).cast("double") / F.col("cohort_size").cast("double")).alias(
            "retention"
        ),
    )


def customer_lifespan_survival(master: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of customer lifetimes in days.

    A churned customer's lifetime is their tenure and ends in an event; an
    active one is censored at tenure plus recency. The running windows span
    one row per distinct lifetime, a number bounded by the days the data
    covers, not by the customer count.
    """
    churned = F.col("Churn_Status") == F.lit("Churned")
    life = master.where(F.col("Recency").isNotNull()).select(
        F.when(churned, F.col("Tenure_Days")).otherwise(F.col("Tenure_Days") + F.col("Recency")).alias("t"),
        churned.alias("event"),
    )
    per_t = life.groupBy("t").agg(F.count(F.lit(1)).alias("n"), F.count_if("event").alias("events"))
    at_risk = F.sum("n").over(Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0))
    with_risk = per_t.withColumn("at_risk", at_risk)
    factor = F.lit(1.0) - F.col("events").cast("double") / F.col("at_risk").cast("double")
    survival = F.product(factor).over(Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    return (
        with_risk.withColumn("survival", survival)
        .where(F.col("events") > 0)
        .select(
            F.col("t").cast("long").alias("lifetime_days"),
            F.col("at_risk").cast("long").alias("at_risk"),
            F.col("events").cast("long").alias("events"),
            "survival",
        )
    )


def monthly_segment_history(tx: DataFrame, tiles: int = 5, threshold_days: int = 90) -> DataFrame:
    """Each customer's scores, segment and churn status as of every month end.

    For month M only lines dated before the first instant of M + 1 count, and
    the reference date is their latest date. Instead of re-running the whole
    job per month, lines reduce once to (customer, month) figures; running
    windows per customer accumulate them month by month, and the three
    tilings run per month in one distributed pass each.
    """
    # One row for each invoice and month, written once: both figures below come from it.
    dated = (
        tx.where(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", "InvoiceNo", invoice_month().alias("month"))
        .agg(F.sum(money_units("TotalPrice")).alias("spend"), F.max("InvoiceDate").alias("last"))
        .checkpoint(eager=True)
    )
    spend = dated.groupBy("CustomerID", "month").agg(F.sum("spend").alias("spend"), F.max("last").alias("last"))
    # An invoice counts from the month of its first dated line.
    new_invoices = (
        dated.groupBy("CustomerID", "InvoiceNo")
        .agg(F.min("month").alias("month"))
        .groupBy("CustomerID", "month")
        .agg(F.count(F.lit(1)).alias("new_invoices"))
    )
    s_, n_ = spend.alias("s"), new_invoices.alias("n")
    monthly = s_.join(
        n_,
        [F.col("s.CustomerID").eqNullSafe(F.col("n.CustomerID")), F.col("s.month") == F.col("n.month")],
        "left",
    ).select("s.CustomerID", "s.month", "s.spend", "s.last", "n.new_invoices")
    # Customer-month rows are read for the month range, the grid and the
    # reference dates: write them once instead of scanning the lines again.
    monthly = monthly.checkpoint(eager=True)
    last_month = monthly.agg(F.max("month")).scalar()
    first_seen = monthly.groupBy("CustomerID").agg(F.min("month").alias("first"))
    grid = first_seen.select(
        "CustomerID", F.explode(F.sequence("first", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    upto = Window.partitionBy("CustomerID").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # NULL-safe on CustomerID: the NULL-id customer is tiled like any other.
    g, m = grid.alias("g"), monthly.alias("m")
    cond = [F.col("g.CustomerID").eqNullSafe(F.col("m.CustomerID")), F.col("g.month") == F.col("m.month")]
    history = g.join(m, cond, "left").select(
        F.col("g.CustomerID").alias("CustomerID"),
        F.col("g.month").alias("month"),
        "new_invoices",
        "spend",
        "last",
    )
    history = history.select(
        "CustomerID",
        "month",
        F.sum(F.coalesce("new_invoices", F.lit(0))).over(upto).cast("long").alias("Frequency"),
        units_to_money(F.sum("spend").over(upto)).alias("Monetary"),
        F.max("last").over(upto).alias("LastPurchase"),
    )
    # Reference date per month: the latest line before the cutoff. One row per month.
    months = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # Months without lines keep the date of the last month that has some.
    span = F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    refs = (
        monthly.agg(span.alias("months"))
        .select(F.explode("months").alias("month"))
        .join(monthly.groupBy("month").agg(F.max("last").alias("m_last")), "month", "left")
        .select("month", F.max("m_last").over(months).alias("ref"))
    )
    history = history.join(F.broadcast(refs), "month").withColumn("Recency", days_between("LastPurchase", "ref"))
    # Written once: the first tiling counts, samples and sorts it.
    scored = history.select("month", "CustomerID", "Recency", "Frequency", "Monetary").checkpoint(eager=True)
    for out, order in score_orders().items():
        scored = exact_tiles(scored, order, out, tiles, by=("month",))
    return scored.where(F.col("CustomerID").isNotNull()).select(
        "month",
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        segment_label("R_Score", "F_Score", "M_Score").alias("Segment"),
        churn_flag(threshold_days).alias("Churn_Status"),
    )


# Equivalent SQL (DuckDB).
COHORT_RETENTION_SQL = f"""WITH {CLEAN_CTE},
act AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
        FROM clean WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL),
coh AS (SELECT CustomerID, MIN(month) AS cohort FROM act GROUP BY CustomerID),
sizes AS (SELECT cohort, COUNT(*) AS n FROM coh GROUP BY cohort),
lm AS (SELECT MAX(month) AS lm FROM act),
grid AS (SELECT s.cohort, s.n, t.k FROM sizes s, lm, range(0, datediff('month', s.cohort, lm.lm) + 1) t(k)),
hits AS (SELECT c.cohort, datediff('month', c.cohort, a.month) AS k, COUNT(*) AS active
         FROM act a JOIN coh c ON a.CustomerID = c.CustomerID GROUP BY 1, 2)
SELECT g.cohort AS cohort_month, CAST(g.k AS INTEGER) AS month_offset, CAST(g.n AS BIGINT) AS cohort_size,
       CAST(COALESCE(h.active, 0) AS BIGINT) AS active_customers,
       CAST(COALESCE(h.active, 0) AS DOUBLE) / CAST(g.n AS DOUBLE) AS retention
FROM grid g LEFT JOIN hits h ON g.cohort = h.cohort AND g.k = h.k"""

CUSTOMER_LIFESPAN_SURVIVAL_SQL = f"""WITH {CUSTOMER_CTES},
life AS (SELECT CASE WHEN Churn_Status = 'Churned' THEN Tenure_Days ELSE Tenure_Days + Recency END AS t,
                Churn_Status = 'Churned' AS ev FROM master WHERE Recency IS NOT NULL),
g AS (SELECT t, COUNT(*) AS n, COUNT(*) FILTER (WHERE ev) AS d FROM life GROUP BY t),
r AS (SELECT t, d, SUM(n) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_risk FROM g),
s AS (SELECT t, d, at_risk,
             PRODUCT(1.0::DOUBLE - CAST(d AS DOUBLE) / CAST(at_risk AS DOUBLE))
               OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival FROM r)
SELECT CAST(t AS BIGINT) AS lifetime_days, CAST(at_risk AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS events, survival
FROM s WHERE d > 0"""

MONTHLY_SEGMENT_HISTORY_SQL = f"""WITH {CLEAN_CTE},
dated AS (SELECT * FROM clean WHERE InvoiceDate IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month FROM range(
             (SELECT date_trunc('month', MIN(InvoiceDate)) FROM dated),
             (SELECT date_trunc('month', MAX(InvoiceDate)) FROM dated) + INTERVAL 1 MONTH,
             INTERVAL 1 MONTH) t(m)),
hist AS (SELECT mo.month, d.* FROM months mo JOIN dated d ON d.InvoiceDate < mo.month + INTERVAL 1 MONTH),
base AS (SELECT month, CustomerID, MAX(InvoiceDate) AS last, CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
                CAST(SUM(CAST(TotalPrice AS DECIMAL(18,4))) AS DOUBLE) AS Monetary
         FROM hist GROUP BY month, CustomerID),
refs AS (SELECT month, MAX(last) AS d FROM base GROUP BY month),
b2 AS (SELECT b.*, CAST(CAST(r.d AS DATE) - CAST(b.last AS DATE) AS BIGINT) AS Recency
       FROM base b JOIN refs r ON b.month = r.month),
scored AS (SELECT *,
  NTILE(5) OVER (PARTITION BY month ORDER BY Recency DESC NULLS LAST, CustomerID ASC NULLS LAST) AS R_Score,
  NTILE(5) OVER (PARTITION BY month ORDER BY Frequency ASC NULLS LAST, CustomerID ASC NULLS LAST) AS F_Score,
  NTILE(5) OVER (PARTITION BY month ORDER BY Monetary ASC NULLS LAST, CustomerID ASC NULLS LAST) AS M_Score
  FROM b2)
SELECT month, CustomerID, Recency, Frequency, Monetary, {segment_case_sql()} AS Segment,
       CASE WHEN Recency > 90 THEN 'Churned' ELSE 'Active' END AS Churn_Status
FROM scored WHERE CustomerID IS NOT NULL"""
