"""The ten dashboard measures, evaluated under filters and groupings.

Two grains meet here. Line measures (revenue, orders, order value) sum clean
lines. Customer measures (customers, churn, predicted value, revenue at
risk) sum master rows. A filter on either side narrows the other:

* a line attribute (Country) puts a customer in a group when at least one of
  their lines is in it; the customer then counts once, with their whole
  master row, so a customer who bought in two countries counts in both;
* a customer attribute (Segment) narrows line measures to the lines of the
  customers in that group.

Lines are first reduced to (group, customer, invoice) with partial revenue,
which removes the line-level volume before any join. Customer measures use a
distinct (group, customer) bridge joined to the master table once, so a
customer is never multiplied by their line count. Adaptive execution splits
the partitions of very large customers in the one invoice-grain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import money_sum, money_units, percent, units_to_money
from basketlens.operators.customers import CUSTOMER_CTES

LINE_MEASURES = ("total_revenue", "total_orders", "avg_order_value")
CUSTOMER_MEASURES = (
    "total_customers",
    "churned_customers",
    "churn_rate_pct",
    "active_customers",
    "total_predicted_clv",
    "avg_predicted_clv",
    "revenue_at_risk",
)
ALL_MEASURES = (
    "total_revenue",
    "total_orders",
    "avg_order_value",
    "total_customers",
    "churned_customers",
    "churn_rate_pct",
    "active_customers",
    "total_predicted_clv",
    "avg_predicted_clv",
    "revenue_at_risk",
)
_COUNTS = ("total_orders", "total_customers", "churned_customers", "active_customers")
_MASTER_VALUES = ("CustomerID", "Churn_Status", "Predicted_CLV", "Monetary")


def _money(c: Column | str) -> Column:
    return money_units(c)


def _line_aggregates(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Line measures per group from (group, customer, invoice, revenue) rows."""
    grouped = lines.groupBy(*keys) if keys else lines
    return grouped.agg(
        units_to_money(F.sum("revenue")).alias("total_revenue"),
        F.count_distinct("InvoiceNo").alias("total_orders"),
    )


def _customer_aggregates(bridge: DataFrame, keys: list[str]) -> DataFrame:
    """Customer measures per group from one row per (group, customer) with master values."""
    churned = F.col("Churn_Status") == F.lit("Churned")
    grouped = bridge.groupBy(*keys) if keys else bridge
    return grouped.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(churned).alias("churned_customers"),
        units_to_money(F.sum(_money("Predicted_CLV"))).alias("total_predicted_clv"),
        F.count("Predicted_CLV").alias("_clv_n"),
        units_to_money(F.sum(F.when(churned, _money("Monetary")))).alias("revenue_at_risk"),
    )


def _finish(df: DataFrame, keys: list[str], measures: Sequence[str]) -> DataFrame:
    """Derived measures, zero counts for empty groups, and the requested column order."""
    cols = {k: F.col(k) for k in keys}
    have = set(df.columns)
    for c in _COUNTS:
        if c in have:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    derived = {
        "avg_order_value": lambda: F.try_divide(F.col("total_revenue"), F.col("total_orders").cast("double")),
        "churn_rate_pct": lambda: percent("churned_customers", "total_customers"),
        "active_customers": lambda: (F.col("total_customers") - F.col("churned_customers")).cast("long"),
        "avg_predicted_clv": lambda: F.try_divide(F.col("total_predicted_clv"), F.col("_clv_n").cast("double")),
    }
    out = []
    for m in measures:
        expr = derived[m]() if m in derived else F.col(m)
        out.append(expr.cast("long" if m in _COUNTS else "double").alias(m))
    return df.select(*cols.values(), *out)


def sliced_measures(
    tx: DataFrame,
    master: DataFrame,
    measures: Sequence[str] = ALL_MEASURES,
    line_by: Sequence[str] = (),
    customer_by: Sequence[str] = (),
    tx_filter: Column | None = None,
    customer_filter: Column | None = None,
) -> DataFrame:
    """Evaluate ``measures`` per group of ``line_by`` (tx columns) and ``customer_by`` (master columns).

    ``tx_filter`` narrows lines and, through them, customers; ``customer_filter``
    narrows customers and, through them, lines. NULL group values form their
    own groups. Counts of an empty group are 0; its sums and ratios are NULL.
    Nothing is rounded.
    """
    unknown = set(measures) - set(ALL_MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    line_by, customer_by = list(line_by), list(customer_by)
    keys = line_by + customer_by
    want_lines = any(m in LINE_MEASURES for m in measures)
    want_customers = any(m in CUSTOMER_MEASURES for m in measures)

    if customer_filter is not None:
        master = master.where(customer_filter)
    if tx_filter is not None:
        tx = tx.where(tx_filter)
    customers = master.select(*_MASTER_VALUES, *[c for c in customer_by if c not in _MASTER_VALUES])
    if customer_filter is not None:
        tx = tx.join(master.select("CustomerID"), "CustomerID", "left_semi")

    # Lines reduced to one row per (line group, customer, invoice). Both the
    # line measures and the customer bridge read this one aggregate, so the
    # plan shuffles the lines once.
    invoices = tx.groupBy(*line_by, "CustomerID", "InvoiceNo").agg(F.sum(_money("TotalPrice")).alias("revenue"))
    lines = invoices
    if customer_by:
        # Line measures grouped by a customer attribute need it on every invoice.
        attrs = master.select("CustomerID", *customer_by)
        lines = lines.join(attrs, "CustomerID", "left")
    result = None
    if want_lines:
        result = _line_aggregates(lines, keys)
    if want_customers:
        if tx_filter is None and not line_by:
            # No line-side slice: every master row of the group counts.
            bridge = customers
        else:
            pairs = invoices.where(F.col("CustomerID").isNotNull()).select(*line_by, "CustomerID").distinct()
            bridge = pairs.join(customers, "CustomerID", "inner")
        cust = _customer_aggregates(bridge, keys)
        if result is None:
            result = cust
        elif not keys:
            # Two one-row aggregates: the customer figures ride along as scalar subqueries.
            result = result.select("*", *[cust.select(c).scalar().alias(c) for c in cust.columns])
        else:
            # Both sides descend from the same lines, so refer to them by alias.
            left, right = result.alias("lm"), cust.alias("cm")
            cond = [F.col(f"lm.{k}").eqNullSafe(F.col(f"cm.{k}")) for k in keys]
            result = left.join(right, cond, "full").select(
                *[F.coalesce(F.col(f"lm.{k}"), F.col(f"cm.{k}")).alias(k) for k in keys],
                *[F.col(f"lm.{c}") for c in result.columns if c not in keys],
                *[F.col(f"cm.{c}") for c in cust.columns if c not in keys],
            )
    return _finish(result, keys, measures)


def _scalar(tx: DataFrame, master: DataFrame, name: str, **kw) -> DataFrame:
    return sliced_measures(tx, master, [name], **kw)


def total_revenue(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Sum of TotalPrice over the lines in the slice."""
    if not kw:
        return tx.agg(money_sum("TotalPrice").alias("total_revenue"))
    return _scalar(tx, master, "total_revenue", **kw)


def order_totals(tx: DataFrame) -> DataFrame:
    """One row over all lines: ``total_orders`` and ``avg_order_value``."""
    totals = tx.agg(
        money_sum("TotalPrice").alias("total_revenue"), F.count_distinct("InvoiceNo").alias("total_orders")
    )
    return _finish(totals, [], ["total_orders", "avg_order_value"])


def total_customers(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Distinct master customers in the slice."""
    return _scalar(tx, master, "total_customers", **kw)


def total_orders(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Distinct invoice numbers among the lines in the slice."""
    return _scalar(tx, master, "total_orders", **kw)


def avg_order_value(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Revenue per distinct invoice (not the mean of per-customer order values)."""
    return _scalar(tx, master, "avg_order_value", **kw)


def churned_customers(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Distinct customers whose status is Churned."""
    return _scalar(tx, master, "churned_customers", **kw)


def churn_rate_pct(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Churned customers as a percentage of all customers in the slice."""
    return _scalar(tx, master, "churn_rate_pct", **kw)


def active_customers(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Customers in the slice who are not churned."""
    return _scalar(tx, master, "active_customers", **kw)


def total_predicted_clv(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Sum of the stored, already rounded Predicted_CLV."""
    return _scalar(tx, master, "total_predicted_clv", **kw)


def avg_predicted_clv(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Mean Predicted_CLV per customer in the slice."""
    return _scalar(tx, master, "avg_predicted_clv", **kw)


def revenue_at_risk(tx: DataFrame, master: DataFrame, **kw) -> DataFrame:
    """Historical spend (Monetary, not predicted value) of churned customers."""
    return _scalar(tx, master, "revenue_at_risk", **kw)


def measures_by_country(tx: DataFrame, master: DataFrame) -> DataFrame:
    """All ten measures per Country text, with country filtering customers through their lines."""
    return sliced_measures(tx, master, line_by=["Country"])


def measures_by_segment(tx: DataFrame, master: DataFrame) -> DataFrame:
    """All ten measures per master Segment; the segment narrows lines to its customers' lines."""
    return sliced_measures(tx, master, customer_by=["Segment"]).where(F.col("Segment").isNotNull())


def measures_by_country_and_segment(tx: DataFrame, master: DataFrame) -> DataFrame:
    """All ten measures per (Country, Segment) pair among the lines; NULL-id lines get a NULL Segment."""
    return sliced_measures(tx, master, line_by=["Country"], customer_by=["Segment"])


# Equivalent SQL (DuckDB) for the grouped and whole-table measures.
def _measures_sql(line_keys: tuple[str, ...], customer_keys: tuple[str, ...], drop_null_group: bool = False) -> str:
    keys = line_keys + customer_keys
    key_list = ", ".join(keys)
    seg_join = "LEFT JOIN master s ON c.CustomerID = s.CustomerID" if customer_keys else ""
    key_sel = ", ".join([f"c.{k}" for k in line_keys] + [f"s.{k}" for k in customer_keys])
    values = ", ".join(f"m.{c}" for c in (*_MASTER_VALUES, *customer_keys))
    if line_keys:
        pairs = f"SELECT DISTINCT {', '.join(line_keys)}, CustomerID FROM clean WHERE CustomerID IS NOT NULL"
        line_cols = ", ".join(f"p.{k}" for k in line_keys)
        bridge = f"SELECT {line_cols}, {values} FROM ({pairs}) p JOIN master m ON p.CustomerID = m.CustomerID"
    else:
        bridge = f"SELECT {values} FROM master m"
    join_on = " AND ".join(f"lm.{k} IS NOT DISTINCT FROM cm.{k}" for k in keys)
    where = f"WHERE lm.{customer_keys[0]} IS NOT NULL" if drop_null_group else ""
    return f"""WITH {CUSTOMER_CTES},
lm AS (SELECT {key_sel}, CAST(SUM(CAST(c.TotalPrice AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue,
              COUNT(DISTINCT c.InvoiceNo) AS total_orders
       FROM clean c {seg_join} GROUP BY ALL),
br AS ({bridge}),
cm AS (SELECT {key_list}, COUNT(*) AS total_customers,
              COUNT(*) FILTER (WHERE Churn_Status = 'Churned') AS churned_customers,
              CAST(SUM(CAST(Predicted_CLV AS DECIMAL(18,4))) AS DOUBLE) AS total_predicted_clv,
              COUNT(Predicted_CLV) AS n_clv,
              CAST(SUM(CASE WHEN Churn_Status = 'Churned' THEN CAST(Monetary AS DECIMAL(18,4)) END) AS DOUBLE) AS revenue_at_risk
       FROM br GROUP BY {key_list})
SELECT {', '.join(f'lm.{k}' for k in keys)}, lm.total_revenue, CAST(lm.total_orders AS BIGINT) AS total_orders,
       lm.total_revenue / CAST(lm.total_orders AS DOUBLE) AS avg_order_value,
       CAST(COALESCE(cm.total_customers, 0) AS BIGINT) AS total_customers,
       CAST(COALESCE(cm.churned_customers, 0) AS BIGINT) AS churned_customers,
       100.0::DOUBLE * COALESCE(cm.churned_customers, 0) / NULLIF(COALESCE(cm.total_customers, 0), 0) AS churn_rate_pct,
       CAST(COALESCE(cm.total_customers, 0) - COALESCE(cm.churned_customers, 0) AS BIGINT) AS active_customers,
       cm.total_predicted_clv, cm.total_predicted_clv / NULLIF(cm.n_clv, 0) AS avg_predicted_clv,
       cm.revenue_at_risk
FROM lm LEFT JOIN cm ON {join_on} {where}"""


MEASURES_BY_COUNTRY_SQL = _measures_sql(("Country",), ())
MEASURES_BY_SEGMENT_SQL = _measures_sql((), ("Segment",), drop_null_group=True)
SLICED_MEASURES_SQL = _measures_sql(("Country",), ("Segment",))

_TOTALS = f"""WITH {CUSTOMER_CTES},
t AS (SELECT CAST(SUM(CAST(TotalPrice AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
             CAST(COUNT(DISTINCT InvoiceNo) AS BIGINT) AS orders FROM clean),
m AS (SELECT CAST(COUNT(DISTINCT CustomerID) AS BIGINT) AS customers,
             CAST(COUNT(DISTINCT CustomerID) FILTER (WHERE Churn_Status = 'Churned') AS BIGINT) AS churned,
             CAST(SUM(CAST(Predicted_CLV AS DECIMAL(18,4))) AS DOUBLE) AS clv, COUNT(Predicted_CLV) AS n_clv,
             CAST(SUM(CASE WHEN Churn_Status = 'Churned' THEN CAST(Monetary AS DECIMAL(18,4)) END) AS DOUBLE) AS risk
      FROM master)
SELECT {{expr}} FROM t, m"""

TOTAL_REVENUE_SQL = _TOTALS.format(expr="revenue AS total_revenue")
TOTAL_CUSTOMERS_SQL = _TOTALS.format(expr="customers AS total_customers")
TOTAL_ORDERS_SQL = _TOTALS.format(expr="orders AS total_orders")
AVG_ORDER_VALUE_SQL = _TOTALS.format(expr="revenue / NULLIF(CAST(orders AS DOUBLE), 0) AS avg_order_value")
CHURNED_CUSTOMERS_SQL = _TOTALS.format(expr="churned AS churned_customers")
CHURN_RATE_PCT_SQL = _TOTALS.format(expr="100.0::DOUBLE * churned / NULLIF(customers, 0) AS churn_rate_pct")
ACTIVE_CUSTOMERS_SQL = _TOTALS.format(expr="customers - churned AS active_customers")
TOTAL_PREDICTED_CLV_SQL = _TOTALS.format(expr="clv AS total_predicted_clv")
AVG_PREDICTED_CLV_SQL = _TOTALS.format(expr="clv / NULLIF(n_clv, 0) AS avg_predicted_clv")
REVENUE_AT_RISK_SQL = _TOTALS.format(expr="risk AS revenue_at_risk")
