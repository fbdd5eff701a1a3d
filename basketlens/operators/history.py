"""Results as they were known earlier: restated revenue, quality run by run, and tested predictions."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import money_sum, money_units, units_to_money
from basketlens.functions.parsing import timestamp_ntz_literal
from basketlens.operators import customers
from basketlens.operators.cleaning import CLEAN_CTE, CLEAN_TRANSACTIONS_SQL, VALID_LINE_SQL, typed_lines
from basketlens.operators.quality import _CANCELLED_SQL, _INVALID_SQL, _MISSING_SQL, QUALITY_CHECKS, check_counts
from basketlens.operators.reports import invoice_month


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def revenue_restatement(tx: DataFrame) -> DataFrame:
    """Revenue and orders of each invoice month as known at the end of each loading month.

    ``tx`` is the clean line table with ``loaded_at``. A month's rows start
    with the first load of its lines and go on to the last load of all,
    months without loads included. Lines are summed per invoice and month
    before anything is compared, and the running totals cover one row for
    each pair of months.
    """
    known = invoice_month("loaded_at").alias("known_month")
    invoices = (
        tx.where(F.col("InvoiceDate").isNotNull())
        .groupBy(invoice_month().alias("month"), "InvoiceNo", known)
        .agg(F.sum(money_units("TotalPrice")).alias("amount"))
    )
    first_load = F.min("known_month").over(Window.partitionBy("month", "InvoiceNo"))
    loads = (
        invoices.withColumn("new", F.col("known_month") == first_load)
        .groupBy("month", "known_month")
        .agg(F.sum("amount").alias("amount"), F.count_if("new").alias("new"))
        .checkpoint(eager=True)
    )
    last = loads.agg(F.max("known_month")).scalar()
    calendar = loads.groupBy("month").agg(F.min("known_month").alias("first"))
    calendar = calendar.select("month", _months(F.col("first"), last).alias("known_month"))
    so_far = Window.partitionBy("month").orderBy("known_month")
    return calendar.join(loads, ["month", "known_month"], "left").select(
        "month",
        "known_month",
        units_to_money(F.sum("amount").over(so_far)).alias("revenue"),
        F.sum("new").over(so_far).alias("orders"),
        units_to_money(F.coalesce("amount", F.lit(0.0))).alias("added_revenue"),
    )


def quality_by_month(raw: DataFrame) -> DataFrame:
    """The quality report as of the end of each loading month, from one pass over the raw lines.

    ``lines`` and ``share`` cover everything loaded so far and ``new_lines``
    the month itself; months without loads are included.
    """
    loads = typed_lines(raw, amounts_only=True).groupBy(invoice_month("loaded_at").alias("run_month")).agg(*check_counts())
    loads = loads.checkpoint(eager=True)
    calendar = loads.agg(F.min("run_month").alias("first"), F.max("run_month").alias("last"))
    calendar = calendar.select(_months(F.col("first"), F.col("last")).alias("run_month"))
    # One row for each calendar month.
    so_far = Window.partitionBy().orderBy("run_month")
    totals = {name: F.sum(name).over(so_far) for name in QUALITY_CHECKS}
    rows = [
        F.struct(
            F.lit(name).alias("check"),
            totals[name].alias("lines"),
            F.try_divide(totals[name].cast("double"), totals["raw_lines"].cast("double")).alias("share"),
            F.coalesce(name, F.lit(0)).cast("long").alias("new_lines"),
        )
        for name in QUALITY_CHECKS
    ]
    found = calendar.join(loads, "run_month", "left").select("run_month", F.array(*rows).alias("rows"))
    return found.select("run_month", F.inline("rows"))


def backtest_predictions(tx: DataFrame, days: int = 365) -> DataFrame:
    """How predictions made ``days`` before the last invoice compare with what customers then did.

    The customer master is built from the lines up to that time alone. Per
    segment and churn status: customers, those who bought again, predicted and
    actual spend, and the mean absolute difference of the two. The lines are
    read once, into a stored table of invoices.
    """
    invoices = (
        tx.where(F.col("InvoiceDate").isNotNull())
        .groupBy("CustomerID", "InvoiceNo", "InvoiceDate")
        .agg(money_sum("TotalPrice").alias("TotalPrice"))
        .checkpoint(eager=True)
    )
    last = invoices.agg(F.max("InvoiceDate")).first()[0]
    cutoff = timestamp_ntz_literal(last and last - datetime.timedelta(days=days))
    master = customers.customer_master(customers.customer_profile(invoices.where(F.col("InvoiceDate") <= cutoff)))
    later = invoices.where(F.col("InvoiceDate") > cutoff).groupBy("CustomerID").agg(money_sum("TotalPrice").alias("later"))
    actual = F.coalesce("later", F.lit(0.0))
    return (
        master.join(later, "CustomerID", "left")
        .groupBy("Segment", "Churn_Status")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count("later").alias("returned_customers"),
            money_sum("Predicted_CLV").alias("predicted_clv"),
            money_sum(actual).alias("actual_spend"),
            F.avg(F.abs(F.col("Predicted_CLV") - actual)).alias("mean_abs_error"),
        )
    )


# Equivalent SQL (DuckDB).
REVENUE_RESTATEMENT_SQL = f"""WITH l AS (
  SELECT CAST(date_trunc('month', c.InvoiceDate) AS DATE) AS month, CAST(date_trunc('month', c.loaded_at) AS DATE) AS known,
         c.InvoiceNo, CAST(c.TotalPrice AS DECIMAL(18,4)) AS amount
  FROM ({CLEAN_TRANSACTIONS_SQL.replace("AS TotalPrice", "AS TotalPrice, loaded_at")}) c WHERE c.InvoiceDate IS NOT NULL),
k AS (SELECT month, CAST(UNNEST(generate_series(MIN(known), (SELECT MAX(known) FROM l), INTERVAL 1 MONTH)) AS DATE) AS known_month
      FROM l GROUP BY month)
SELECT k.month, k.known_month, CAST(SUM(l.amount) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT l.InvoiceNo) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(l.amount) FILTER (WHERE l.known = k.known_month), 0) AS DOUBLE) AS added_revenue
FROM k JOIN l ON l.month = k.month AND l.known <= k.known_month GROUP BY 1, 2"""

QUALITY_HISTORY_SQL = f"""WITH l AS (
  SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS loaded, u."check" AS "check", u.yes
  FROM invoice_lines, LATERAL (VALUES ('raw_lines', TRUE), ('missing_customer', {_MISSING_SQL}), ('cancelled', {_CANCELLED_SQL}),
                                      ('invalid_amount', {_INVALID_SQL}), ('clean_lines', {VALID_LINE_SQL})) AS u("check", yes)),
m AS (SELECT CAST(UNNEST(generate_series(MIN(loaded), MAX(loaded), INTERVAL 1 MONTH)) AS DATE) AS run_month FROM l)
SELECT m.run_month, l."check", CAST(COUNT(*) FILTER (WHERE l.yes) AS BIGINT) AS lines,
       COUNT(*) FILTER (WHERE l.yes) / CAST(COUNT(*) AS DOUBLE) AS share,
       CAST(COUNT(*) FILTER (WHERE l.yes AND l.loaded = m.run_month) AS BIGINT) AS new_lines
FROM m JOIN l ON l.loaded <= m.run_month GROUP BY 1, 2"""

# The customer tables of BACKTEST_PREDICTIONS_SQL read only the lines up to the cutoff.
BACKTEST_PREDICTIONS_SQL = f"""WITH {customers.CUSTOMER_CTES.replace(CLEAN_CTE, f'''{CLEAN_CTE.replace("clean AS", "every_line AS", 1)},
cutoff AS (SELECT MAX(InvoiceDate) - INTERVAL 365 DAY AS at FROM every_line),
clean AS (SELECT e.* FROM every_line e, cutoff WHERE e.InvoiceDate <= cutoff.at)''')},
later AS (SELECT e.CustomerID, SUM(CAST(e.TotalPrice AS DECIMAL(18,4))) AS spend
          FROM every_line e, cutoff WHERE e.InvoiceDate > cutoff.at GROUP BY 1)
SELECT m.Segment, m.Churn_Status, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(l.spend) AS BIGINT) AS returned_customers,
       CAST(SUM(CAST(m.Predicted_CLV AS DECIMAL(18,4))) AS DOUBLE) AS predicted_clv,
       CAST(COALESCE(SUM(l.spend), 0) AS DOUBLE) AS actual_spend,
       AVG(ABS(m.Predicted_CLV - COALESCE(CAST(l.spend AS DOUBLE), 0))) AS mean_abs_error
FROM master m LEFT JOIN later l ON l.CustomerID = m.CustomerID GROUP BY 1, 2"""
