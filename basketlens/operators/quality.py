"""Profiling and validation of raw lines and derived tables.

Each report is one aggregation pass: every count is a ``count_if`` in the
same ``agg``, and the one-row result is then turned into rows. Findings are
reported, never raised, so a run never stops on dirty data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlens.functions.money import money_units, units_to_money
from basketlens.functions.parsing import days_to_timestamp
from basketlens.operators.cleaning import (
    CANCELLATION_PREFIX,
    CLEAN_CTE,
    VALID_LINE_SQL,
    _date_sql,
    _double_sql,
    _DAYS,
    REJECT_REASONS,
    _int_sql,
    checks,
    invalid_amount,
    line_total,
    typed_lines,
    valid_line,
)
from basketlens.schemas import CLEAN_SCHEMA, MASTER_SCHEMA, RAW_LINE_SCHEMA
from basketlens.operators.customers import CUSTOMER_CTES


def missing_customer() -> Column:
    """CustomerID is NULL or exactly ''."""
    c = F.col("CustomerID")
    return c.isNull() | (c == F.lit(""))


def cancelled() -> Column:
    """InvoiceNo starts with upper-case 'C'."""
    return F.coalesce(F.col("InvoiceNo").startswith(CANCELLATION_PREFIX), F.lit(False))


def missing_customer_count(raw: DataFrame) -> DataFrame:
    """One row: raw lines with no customer."""
    return raw.agg(F.count_if(missing_customer()).alias("missing_customerid"))


def cancelled_line_count(raw: DataFrame) -> DataFrame:
    """One row: raw lines (not invoices) that are cancellations."""
    return raw.agg(F.count_if(cancelled()).alias("cancelled_lines"))


def invalid_amount_count(raw: DataFrame) -> DataFrame:
    """One row: raw lines with a zero or negative quantity or price."""
    return typed_lines(raw, amounts_only=True).agg(F.count_if(invalid_amount()).alias("invalid_amount_lines"))


QUALITY_CHECKS = ("raw_lines", "missing_customer", "cancelled", "invalid_amount", "clean_lines")


def check_counts() -> list[Column]:
    """Over :func:`typed_lines`, how many lines each of the five checks counts."""
    return [
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(missing_customer()).alias("missing_customer"),
        F.count_if(cancelled()).alias("cancelled"),
        F.count_if(invalid_amount()).alias("invalid_amount"),
        F.count_if(valid_line()).alias("clean_lines"),
    ]


def quality_report(raw: DataFrame) -> DataFrame:
    """Five checks as line counts and shares of all raw lines, from one pass over the raw lines.

    The checks overlap, so the shares need not add up.
    """
    return report_of(typed_lines(raw, amounts_only=True).agg(*check_counts()))


def report_of(counts: DataFrame) -> DataFrame:
    """One row per check from one row of :func:`check_counts`."""
    rows = [
        F.struct(
            F.lit(name).alias("check"),
            F.col(name).cast("long").alias("lines"),
            F.try_divide(F.col(name).cast("double"), F.col("raw_lines").cast("double")).alias("share"),
        )
        for name in QUALITY_CHECKS
    ]
    return counts.select(F.inline(F.array(*rows)))


def rejected_by_file(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Rejected lines per delivered file and reason, with their share of the file's lines and who sent it.

    A line with several reasons counts under each. Files missing from ``files``
    have no sender; files without rejected lines have no row.
    """
    failed = checks()
    counts = [F.count_if(failed[reason]).alias(reason) for reason in REJECT_REASONS]
    typed = typed_lines(raw, amounts_only=True)
    by_file = typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("all_lines"), *counts)
    rows = F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("lines")) for r in REJECT_REASONS])
    found = by_file.select("source_file", "all_lines", F.inline(rows)).where("lines > 0")
    return found.join(files.select("source_file", "uploaded_by"), "source_file", "left").select(
        "source_file",
        "reason",
        "uploaded_by",
        "lines",
        (F.col("lines").cast("double") / F.col("all_lines")).alias("share"),
    )


def date_range(tx: DataFrame) -> DataFrame:
    """One row: earliest and latest non-NULL invoice time among clean lines."""
    return tx.agg(F.min("InvoiceDate").alias("first_invoice"), F.max("InvoiceDate").alias("last_invoice"))


def table_profile(tables: dict[str, DataFrame], schemas: dict[str, StructType] | None = None) -> DataFrame:
    """One row per (table, column): 1-based position, Spark SQL type name and the table's row count.

    A table named in ``schemas`` has those columns, and its DataFrame is only
    counted: any DataFrame with as many rows will do.
    """
    parts = []
    for table_name, df in tables.items():
        rows = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(i).cast("int").alias("ordinal"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.col("rows"),
            )
            for i, field in enumerate((schemas or {}).get(table_name, df.schema).fields, start=1)
        ]
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_reason_summary(raw: DataFrame) -> DataFrame:
    """Per cleaning test: raw lines failing it, their share of all raw lines, and lines failing only it.

    A rejected line can fail several tests, so the counts overlap; ``only_reason``
    counts the lines this test alone rejects. One pass over the raw lines.
    """
    c = checks()
    aggs = [F.count(F.lit(1)).alias("raw_lines")]
    for name in REJECT_REASONS:
        others = [c[o] for o in REJECT_REASONS if o != name]
        alone = c[name]
        for o in others:
            alone = alone & ~o
        aggs += [F.count_if(c[name]).alias(f"n_{name}"), F.count_if(alone).alias(f"a_{name}")]
    counts = typed_lines(raw, amounts_only=True).agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("reason"),
            F.col(f"n_{name}").alias("lines"),
            F.try_divide(F.col(f"n_{name}").cast("double"), F.col("raw_lines").cast("double")).alias("share"),
            F.col(f"a_{name}").alias("only_reason"),
        )
        for name in REJECT_REASONS
    ]
    return counts.select(F.inline(F.array(*rows)))


RECONCILE_CHECKS = (
    "rfm_vs_master_customers",
    "master_unique_customers",
    "status_customers",
    "status_revenue",
    "segment_customers",
    "line_revenue",
)


def reconcile(tx: DataFrame, profile: DataFrame, master: DataFrame) -> DataFrame:
    """Cross-checks between clean lines, the customer tables and the master table.

    ``profile`` holds one row per customer of the RFM table (NULL id
    included). Each check is (expected, actual, ok) with a relative tolerance
    of 1e-6; a failing check is reported, not corrected.
    """
    def money(c: str) -> Column:
        return money_units(c)

    active = F.col("Churn_Status") == F.lit("Active")
    churned = F.col("Churn_Status") == F.lit("Churned")
    zero = F.lit(0).cast("long")
    m = master.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("CustomerID").alias("ids"),
        F.count_if(active | churned).alias("status_rows"),
        units_to_money(F.coalesce(F.sum(money("Monetary")), zero)).alias("monetary"),
        units_to_money(
            F.coalesce(F.sum(F.when(active, money("Monetary"))), zero)
            + F.coalesce(F.sum(F.when(churned, money("Monetary"))), zero)
        ).alias("status_monetary"),
    )
    rfm_rows = profile.agg(F.count(F.lit(1))).scalar()
    segment_rows = master.groupBy("Segment").count().agg(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    line_revenue = tx.agg(units_to_money(F.coalesce(F.sum(money("TotalPrice")), zero))).scalar()
    pairs = {
        "rfm_vs_master_customers": (rfm_rows, F.col("rows")),
        "master_unique_customers": (F.col("ids"), F.col("rows")),
        "status_customers": (F.col("rows"), F.col("status_rows")),
        "status_revenue": (F.col("monetary"), F.col("status_monetary")),
        "segment_customers": (F.col("rows"), segment_rows),
        "line_revenue": (line_revenue, F.col("monetary")),
    }
    rows = []
    for name in RECONCILE_CHECKS:
        e, a = (x.cast("double") for x in pairs[name])
        ok = F.abs(e - a) <= F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(e))
        rows.append(F.struct(F.lit(name).alias("check"), e.alias("expected"), a.alias("actual"), ok.alias("ok")))
    return m.select(F.inline(F.array(*rows)))


def file_load_audit(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered workbook: arrival, raw and clean line counts, invoice period and revenue.

    Lines are aggregated per file first (partial aggregation on every
    partition), then joined to the file list, which has one row per file.
    """
    valid = valid_line()

    def when_valid(c: Column) -> Column:
        return F.when(valid, c)

    per_file = typed_lines(raw).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(valid).alias("clean_lines"),
        F.min(when_valid(days_to_timestamp(_DAYS))).alias("first_invoice"),
        F.max(when_valid(days_to_timestamp(_DAYS))).alias("last_invoice"),
        units_to_money(F.sum(when_valid(money_units(line_total())))).alias("revenue"),
    )
    listed = files.select("source_file", "received_at", F.lit(True).alias("listed"))
    return listed.join(per_file, "source_file", "full").select(
        "source_file",
        "received_at",
        F.coalesce("raw_lines", F.lit(0)).cast("long").alias("raw_lines"),
        F.coalesce("clean_lines", F.lit(0)).cast("long").alias("clean_lines"),
        "first_invoice",
        "last_invoice",
        "revenue",
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )


# Equivalent SQL (DuckDB) over the raw table and the tables built from it.
_MISSING_SQL = "(CustomerID IS NULL OR CustomerID = '')"
_CANCELLED_SQL = "COALESCE(starts_with(InvoiceNo, 'C'), FALSE)"
_INVALID_SQL = (
    f"(COALESCE({_int_sql('Quantity')} <= 0, FALSE) OR COALESCE({_double_sql('UnitPrice')} <= 0, FALSE))"
)

MISSING_CUSTOMER_COUNT_SQL = (
    f"SELECT CAST(COUNT(*) FILTER (WHERE {_MISSING_SQL}) AS BIGINT) AS missing_customerid FROM invoice_lines"
)
CANCELLED_LINE_COUNT_SQL = (
    f"SELECT CAST(COUNT(*) FILTER (WHERE {_CANCELLED_SQL}) AS BIGINT) AS cancelled_lines FROM invoice_lines"
)
INVALID_AMOUNT_COUNT_SQL = (
    f"SELECT CAST(COUNT(*) FILTER (WHERE {_INVALID_SQL}) AS BIGINT) AS invalid_amount_lines FROM invoice_lines"
)

QUALITY_REPORT_SQL = f"""WITH c AS (
  SELECT COUNT(*) AS raw_lines,
         COUNT(*) FILTER (WHERE {_MISSING_SQL}) AS missing_customer,
         COUNT(*) FILTER (WHERE {_CANCELLED_SQL}) AS cancelled,
         COUNT(*) FILTER (WHERE {_INVALID_SQL}) AS invalid_amount,
         COUNT(*) FILTER (WHERE {VALID_LINE_SQL}) AS clean_lines
  FROM invoice_lines)
SELECT u."check", CAST(u.lines AS BIGINT) AS lines, CAST(u.lines AS DOUBLE) / NULLIF(CAST(c.raw_lines AS DOUBLE), 0) AS share
FROM c, LATERAL (VALUES ('raw_lines', c.raw_lines), ('missing_customer', c.missing_customer),
                        ('cancelled', c.cancelled), ('invalid_amount', c.invalid_amount),
                        ('clean_lines', c.clean_lines)) AS u("check", lines)"""

DATE_RANGE_SQL = f"WITH {CLEAN_CTE} SELECT MIN(InvoiceDate) AS first_invoice, MAX(InvoiceDate) AS last_invoice FROM clean"

RECONCILE_SQL = f"""WITH {CUSTOMER_CTES},
m AS (SELECT COUNT(*) AS rows, COUNT(DISTINCT CustomerID) AS ids,
             COUNT(*) FILTER (WHERE Churn_Status IN ('Active', 'Churned')) AS status_rows,
             COALESCE(SUM(CAST(Monetary AS DECIMAL(18,4))), 0) AS monetary,
             COALESCE(SUM(CAST(Monetary AS DECIMAL(18,4))) FILTER (WHERE Churn_Status = 'Active'), 0)
             + COALESCE(SUM(CAST(Monetary AS DECIMAL(18,4))) FILTER (WHERE Churn_Status = 'Churned'), 0) AS status_monetary
      FROM master),
r AS (SELECT COUNT(*) AS rows FROM base),
s AS (SELECT COALESCE(SUM(n), 0) AS rows FROM (SELECT Segment, COUNT(*) AS n FROM master GROUP BY Segment)),
l AS (SELECT COALESCE(SUM(CAST(TotalPrice AS DECIMAL(18,4))), 0) AS revenue FROM clean),
v AS (SELECT u.* FROM m, r, s, l, LATERAL (VALUES
        ('rfm_vs_master_customers', CAST(r.rows AS DOUBLE), CAST(m.rows AS DOUBLE)),
        ('master_unique_customers', CAST(m.ids AS DOUBLE), CAST(m.rows AS DOUBLE)),
        ('status_customers', CAST(m.rows AS DOUBLE), CAST(m.status_rows AS DOUBLE)),
        ('status_revenue', CAST(m.monetary AS DOUBLE), CAST(m.status_monetary AS DOUBLE)),
        ('segment_customers', CAST(m.rows AS DOUBLE), CAST(s.rows AS DOUBLE)),
        ('line_revenue', CAST(l.revenue AS DOUBLE), CAST(m.monetary AS DOUBLE))) AS u("check", expected, actual))
SELECT "check", expected, actual, abs(expected - actual) <= 1e-6 * greatest(1.0, abs(expected)) AS ok FROM v"""

FILE_LOAD_AUDIT_SQL = f"""WITH per_file AS (
  SELECT source_file, COUNT(*) AS raw_lines,
         COUNT(*) FILTER (WHERE {VALID_LINE_SQL}) AS clean_lines,
         MIN(CASE WHEN {VALID_LINE_SQL} THEN {_date_sql('InvoiceDate')} END) AS first_invoice,
         MAX(CASE WHEN {VALID_LINE_SQL} THEN {_date_sql('InvoiceDate')} END) AS last_invoice,
         CAST(SUM(CASE WHEN {VALID_LINE_SQL} THEN CAST(CAST({_int_sql('Quantity')} AS DOUBLE) * {_double_sql('UnitPrice')} AS DECIMAL(18,4)) END) AS DOUBLE) AS revenue
  FROM invoice_lines GROUP BY source_file)
SELECT COALESCE(w.source_file, p.source_file) AS source_file, w.received_at,
       CAST(COALESCE(p.raw_lines, 0) AS BIGINT) AS raw_lines, CAST(COALESCE(p.clean_lines, 0) AS BIGINT) AS clean_lines,
       p.first_invoice, p.last_invoice, p.revenue, w.source_file IS NOT NULL AS listed
FROM workbook_files w FULL OUTER JOIN per_file p ON w.source_file = p.source_file"""


def _profile_values() -> str:
    rows = []
    for table, schema in (("raw", RAW_LINE_SCHEMA), ("clean", CLEAN_SCHEMA), ("master", MASTER_SCHEMA)):
        for i, f in enumerate(schema.fields, start=1):
            rows.append(f"('{table}', '{f.name}', {i}, '{f.dataType.simpleString()}')")
    return ", ".join(rows)


TABLE_PROFILE_SQL = f"""WITH {CUSTOMER_CTES},
cols(table_name, column_name, ordinal, data_type) AS (VALUES {_profile_values()}),
n AS (SELECT 'raw' AS t, COUNT(*) AS rows FROM invoice_lines
      UNION ALL SELECT 'clean', COUNT(*) FROM clean
      UNION ALL SELECT 'master', COUNT(*) FROM master)
SELECT c.table_name, c.column_name, CAST(c.ordinal AS INTEGER) AS ordinal, c.data_type, CAST(n.rows AS BIGINT) AS rows
FROM cols c JOIN n ON c.table_name = n.t"""

_REASON_SQL = {
    "missing_customer": "(CustomerID IS NULL OR CustomerID = '')",
    "missing_invoice": "(InvoiceNo IS NULL)",
    "cancelled": "COALESCE(starts_with(InvoiceNo, 'C'), FALSE)",
    "bad_quantity": f"COALESCE({_int_sql('Quantity')} <= 0, TRUE)",
    "bad_price": f"COALESCE({_double_sql('UnitPrice')} <= 0, TRUE)",
}


def _only(name: str) -> str:
    return " AND ".join([_REASON_SQL[name]] + [f"NOT {_REASON_SQL[o]}" for o in REJECT_REASONS if o != name])


REJECTED_REASON_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS reason, CAST(COUNT(*) FILTER (WHERE {_REASON_SQL[name]}) AS BIGINT) AS lines, "
    f"CAST(COUNT(*) FILTER (WHERE {_REASON_SQL[name]}) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0) AS share, "
    f"CAST(COUNT(*) FILTER (WHERE {_only(name)}) AS BIGINT) AS only_reason FROM invoice_lines"
    for name in REJECT_REASONS
)
