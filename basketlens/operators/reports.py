"""Dashboard datasets: revenue trends, top lists, segment contribution and distributions.

Line-level reports pre-aggregate to a small grain (month x customer, or
country) before any join or distinct count. Reports over the master table
read one row per customer. Windows without a partition appear only over
already-grouped results whose size is bounded by a fixed label set (at most
nine segments) or by the top-n limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import money_sum, money_units, percent, units_to_money
from basketlens.operators.cleaning import CLEAN_CTE
from basketlens.operators.customers import CUSTOMER_CTES

CLV_BAND_EDGES = (0, 100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000)
CHURN_THRESHOLDS = (30, 60, 90, 120, 150, 180, 270, 365)
CLV_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _money(c: str) -> Column:
    return money_units(c)


def invoice_month(c: str = "InvoiceDate") -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(F.col(c)), "month")


def monthly_revenue(tx: DataFrame) -> DataFrame:
    """Per calendar month with dated lines: revenue, distinct invoices, distinct customers."""
    dated = tx.where(F.col("InvoiceDate").isNotNull()).select(
        invoice_month().alias("month"), "InvoiceNo", "CustomerID", _money("TotalPrice").alias("amount")
    )
    per_invoice = dated.groupBy("month", "InvoiceNo", "CustomerID").agg(F.sum("amount").alias("amount"))
    return per_invoice.groupBy("month").agg(
        units_to_money(F.sum("amount")).alias("revenue"),
        F.count_distinct("InvoiceNo").alias("orders"),
        F.count_distinct("CustomerID").alias("customers"),
    )


def monthly_revenue_by_segment(tx: DataFrame, master: DataFrame) -> DataFrame:
    """Monthly revenue split by the customers' current segment (NULL for NULL-id lines)."""
    per_customer = (
        tx.where(F.col("InvoiceDate").isNotNull())
        .groupBy(invoice_month().alias("month"), "CustomerID")
        .agg(F.sum(_money("TotalPrice")).alias("amount"))
    )
    segments = master.select("CustomerID", "Segment")
    return (
        per_customer.join(segments, "CustomerID", "left")
        .groupBy("month", "Segment")
        .agg(
            units_to_money(F.sum("amount")).alias("revenue"),
            F.count("CustomerID").alias("customers"),
        )
    )


def top_by_revenue(tx: DataFrame, by: Sequence[str], n: int = 10, with_quantity: bool = False) -> DataFrame:
    """The ``n`` groups of ``by`` with the most revenue and their share of all revenue.

    Ties break on the group columns ascending, NULL last; rank runs 1..n.
    """
    by = list(by)
    aggs = [F.sum(_money("TotalPrice")).alias("amount")]
    if with_quantity:
        aggs.append(F.sum("Quantity").cast("long").alias("quantity"))
    # The grouped rows feed both the total and the top list: write them once
    # rather than scanning the lines twice.
    grouped = tx.groupBy(*by).agg(*aggs).checkpoint(eager=True)
    total = grouped.agg(units_to_money(F.sum("amount"))).scalar()
    order = [F.col("amount").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in by]]
    top = grouped.orderBy(*order).limit(n)
    extra = ["quantity"] if with_quantity else []
    # The window runs over the n rows left after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *by,
        units_to_money("amount").alias("revenue"),
        *extra,
        F.try_divide(units_to_money("amount"), total).alias("share"),
    )


def top_countries_by_revenue(tx: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` Country texts by revenue, with share of all revenue."""
    return top_by_revenue(tx, ["Country"], n)


def top_products_by_revenue(tx: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (StockCode, Description) products by revenue, with quantity and share."""
    return top_by_revenue(tx, ["StockCode", "Description"], n, with_quantity=True)


def segment_contribution(master: DataFrame) -> DataFrame:
    """Per segment: share of customers and revenue, churned revenue, its rank and share."""
    churned = F.col("Churn_Status") == F.lit("Churned")
    grouped = master.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(_money("Monetary")), F.lit(0).cast("long")).alias("revenue"),
        F.coalesce(F.sum(F.when(churned, _money("Monetary"))), F.lit(0).cast("long")).alias("churned_revenue"),
    )
    # Windows over the grouped rows: one per segment label, at most nine.
    everything = Window.partitionBy()
    all_customers = F.sum("customers").over(everything).cast("double")
    all_revenue = units_to_money(F.sum("revenue").over(everything))
    return grouped.select(
        "Segment",
        "customers",
        F.try_divide(F.col("customers").cast("double"), all_customers).alias("customer_share"),
        units_to_money("revenue").alias("revenue"),
        F.try_divide(units_to_money("revenue"), all_revenue).alias("revenue_share"),
        units_to_money("churned_revenue").alias("churned_revenue"),
        F.try_divide(units_to_money("churned_revenue"), all_revenue).alias("churned_revenue_share"),
        F.rank().over(Window.orderBy(F.col("churned_revenue").desc())).cast("int").alias("churned_revenue_rank"),
    )


def recency_frequency_grid(master: DataFrame, recency_bin: int = 30) -> DataFrame:
    """Customer counts and spend per (recency band, Frequency, Segment)."""
    band = F.floor(F.col("Recency") / F.lit(recency_bin)).cast("long")
    return master.groupBy(band.alias("recency_bin"), "Frequency", "Segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_sum("Monetary").alias("monetary"),
    )


def clv_bands(edges: Sequence[float] = CLV_BAND_EDGES) -> list[tuple[float | None, float | None]]:
    """(lower, upper) bands: below the first edge, between edges, and open above the last."""
    bands = [(None, float(edges[0]))]
    bands += [(float(lo), float(hi)) for lo, hi in zip(edges, edges[1:])]
    bands.append((float(edges[-1]), None))
    return bands


def clv_distribution(master: DataFrame, edges: Sequence[float] = CLV_BAND_EDGES) -> DataFrame:
    """Customers and total Predicted_CLV per band, empty bands included.

    One aggregation pass computes every band's figures, then the single
    result row is turned into one row per band.
    """
    clv = F.col("Predicted_CLV")
    aggs, rows = [], []
    for i, (lo, hi) in enumerate(clv_bands(edges)):
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (clv >= F.lit(lo))
        if hi is not None:
            inside = inside & (clv < F.lit(hi))
        aggs += [F.count_if(inside).alias(f"n{i}"), money_sum(F.when(inside, clv)).alias(f"s{i}")]
        rows.append(
            F.struct(
                F.lit(lo).cast("double").alias("band_lower"),
                F.lit(hi).cast("double").alias("band_upper"),
                F.col(f"n{i}").alias("customers"),
                F.col(f"s{i}").alias("total_predicted_clv"),
            )
        )
    return master.agg(*aggs).select(F.inline(F.array(*rows)))


def churn_threshold_sweep(master: DataFrame, thresholds: Sequence[int] = CHURN_THRESHOLDS) -> DataFrame:
    """Churned and active customers, churn rate and revenue at risk per inactivity threshold.

    One aggregation pass over the master table covers every threshold.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for t in thresholds:
        gone = F.col("Recency") > F.lit(t)
        aggs += [F.count_if(gone).alias(f"c{t}"), money_sum(F.when(gone, F.col("Monetary"))).alias(f"r{t}")]
    rows = [
        F.struct(
            F.lit(t).cast("int").alias("threshold_days"),
            F.col(f"c{t}").alias("churned_customers"),
            (F.col("n") - F.col(f"c{t}")).alias("active_customers"),
            percent(f"c{t}", "n").alias("churn_rate_pct"),
            F.col(f"r{t}").alias("revenue_at_risk"),
        )
        for t in thresholds
    ]
    return master.agg(*aggs).select(F.inline(F.array(*rows)))


def approx_customers_by_country(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per Country text (HyperLogLog++, about 1% error)."""
    return tx.groupBy("Country").agg(F.approx_count_distinct("CustomerID", rsd).cast("long").alias("approx_customers"))


def approx_clv_percentiles(
    master: DataFrame, percentiles: Sequence[float] = CLV_PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate Predicted_CLV percentiles, one row each; values are NULL on an empty table."""
    q = master.agg(F.percentile_approx("Predicted_CLV", list(percentiles), accuracy).alias("q"))
    rows = [
        F.struct(F.lit(p).cast("double").alias("percentile"), F.element_at("q", i + 1).alias("value"))
        for i, p in enumerate(percentiles)
    ]
    return q.select(F.inline(F.array(*rows)))


def repeat_purchase_gaps(tx: DataFrame) -> DataFrame:
    """Distribution of the calendar days between a customer's consecutive invoices.

    Per gap length: how many gaps, the share of all gaps at most that long, and
    how many customers came back after a longer one, whom a churn window of that
    length would have given up too early.
    """
    dated = tx.where(F.col("CustomerID").isNotNull() & F.col("InvoiceDate").isNotNull())
    invoices = dated.groupBy("CustomerID", "InvoiceNo").agg(F.to_date(F.min("InvoiceDate")).alias("day"))
    before = F.lag("day").over(Window.partitionBy("CustomerID").orderBy("day"))
    gaps = invoices.withColumn("gap_days", F.datediff("day", before).cast("long")).where("gap_days IS NOT NULL")
    # A customer's longest gap decides up to which length they have a longer one.
    counted = gaps.groupBy("CustomerID", "gap_days").agg(F.count(F.lit(1)).alias("gaps"))
    longest = F.max("gap_days").over(Window.partitionBy("CustomerID")) == F.col("gap_days")
    lengths = counted.withColumn("longest", longest).groupBy("gap_days")
    lengths = lengths.agg(F.sum("gaps").alias("gaps"), F.count_if("longest").alias("ended"))
    # One row per gap length: at most the days of the whole history.
    upto, every = Window.orderBy("gap_days"), Window.partitionBy()
    return lengths.select(
        "gap_days",
        "gaps",
        (F.sum("gaps").over(upto).cast("double") / F.sum("gaps").over(every)).alias("cumulative_share"),
        (F.sum("ended").over(every) - F.sum("ended").over(upto)).cast("long").alias("customers_with_longer_gap"),
    )


# Equivalent SQL (DuckDB), built on the clean table and the customer master.
_SUM_DEC = "SUM(CAST({c} AS DECIMAL(18,4)))"

MONTHLY_REVENUE_SQL = f"""WITH {CLEAN_CTE}
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
       CAST({_SUM_DEC.format(c='TotalPrice')} AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT CustomerID) AS BIGINT) AS customers
FROM clean WHERE InvoiceDate IS NOT NULL GROUP BY 1"""

MONTHLY_REVENUE_BY_SEGMENT_SQL = f"""WITH {CUSTOMER_CTES}
SELECT CAST(date_trunc('month', c.InvoiceDate) AS DATE) AS month, m.Segment,
       CAST({_SUM_DEC.format(c='c.TotalPrice')} AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT c.CustomerID) AS BIGINT) AS customers
FROM clean c LEFT JOIN master m ON c.CustomerID = m.CustomerID
WHERE c.InvoiceDate IS NOT NULL GROUP BY 1, 2"""

TOP_COUNTRIES_BY_REVENUE_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT Country, {_SUM_DEC.format(c='TotalPrice')} AS amount FROM clean GROUP BY Country)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount DESC, Country ASC NULLS LAST) AS INTEGER) AS rank, Country,
       CAST(amount AS DOUBLE) AS revenue,
       CAST(amount AS DOUBLE) / (SELECT CAST(SUM(amount) AS DOUBLE) FROM g) AS share
FROM g ORDER BY rank LIMIT 10"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {CLEAN_CTE},
g AS (SELECT StockCode, Description, {_SUM_DEC.format(c='TotalPrice')} AS amount,
             CAST(SUM(Quantity) AS BIGINT) AS quantity FROM clean GROUP BY StockCode, Description)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY amount DESC, StockCode ASC NULLS LAST, Description ASC NULLS LAST) AS INTEGER) AS rank,
       StockCode, Description, CAST(amount AS DOUBLE) AS revenue, quantity,
       CAST(amount AS DOUBLE) / (SELECT CAST(SUM(amount) AS DOUBLE) FROM g) AS share
FROM g ORDER BY rank LIMIT 10"""

SEGMENT_CONTRIBUTION_SQL = f"""WITH {CUSTOMER_CTES},
g AS (SELECT Segment, COUNT(*) AS customers,
             COALESCE({_SUM_DEC.format(c='Monetary')}, 0) AS revenue,
             COALESCE(SUM(CASE WHEN Churn_Status = 'Churned' THEN CAST(Monetary AS DECIMAL(18,4)) END), 0) AS churned
      FROM master GROUP BY Segment)
SELECT Segment, CAST(customers AS BIGINT) AS customers,
       CAST(customers AS DOUBLE) / CAST(SUM(customers) OVER () AS DOUBLE) AS customer_share,
       CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS revenue_share,
       CAST(churned AS DOUBLE) AS churned_revenue,
       CAST(churned AS DOUBLE) / CAST(SUM(revenue) OVER () AS DOUBLE) AS churned_revenue_share,
       CAST(RANK() OVER (ORDER BY churned DESC) AS INTEGER) AS churned_revenue_rank
FROM g"""

RECENCY_FREQUENCY_GRID_SQL = f"""WITH {CUSTOMER_CTES}
SELECT CAST(FLOOR(Recency / 30.0::DOUBLE) AS BIGINT) AS recency_bin, Frequency, Segment,
       CAST(COUNT(*) AS BIGINT) AS customers, CAST({_SUM_DEC.format(c='Monetary')} AS DOUBLE) AS monetary
FROM master GROUP BY 1, 2, 3"""


def _values(rows) -> str:
    def lit(v):
        return "NULL::DOUBLE" if v is None else f"{float(v)}::DOUBLE"

    return ", ".join(f"({lit(lo)}, {lit(hi)})" for lo, hi in rows)


CLV_DISTRIBUTION_SQL = f"""WITH {CUSTOMER_CTES},
bands(band_lower, band_upper) AS (VALUES {_values(clv_bands())})
SELECT b.band_lower, b.band_upper, CAST(COUNT(m.CustomerID) AS BIGINT) AS customers,
       CAST({_SUM_DEC.format(c='m.Predicted_CLV')} AS DOUBLE) AS total_predicted_clv
FROM bands b LEFT JOIN master m
  ON (b.band_lower IS NULL OR m.Predicted_CLV >= b.band_lower)
 AND (b.band_upper IS NULL OR m.Predicted_CLV < b.band_upper)
GROUP BY 1, 2"""

CHURN_THRESHOLD_SWEEP_SQL = f"""WITH {CUSTOMER_CTES},
t(threshold_days) AS (VALUES {', '.join(f'({t})' for t in CHURN_THRESHOLDS)}),
n AS (SELECT COUNT(*) AS customers FROM master)
SELECT CAST(t.threshold_days AS INTEGER) AS threshold_days,
       CAST((SELECT COUNT(*) FROM master m WHERE m.Recency > t.threshold_days) AS BIGINT) AS churned_customers,
       CAST(n.customers - (SELECT COUNT(*) FROM master m WHERE m.Recency > t.threshold_days) AS BIGINT) AS active_customers,
       100.0::DOUBLE * (SELECT COUNT(*) FROM master m WHERE m.Recency > t.threshold_days) / NULLIF(n.customers, 0) AS churn_rate_pct,
       (SELECT CAST({_SUM_DEC.format(c='m.Monetary')} AS DOUBLE) FROM master m WHERE m.Recency > t.threshold_days) AS revenue_at_risk
FROM t, n"""
