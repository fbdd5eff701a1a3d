"""Typing, filtering and cleaning raw invoice lines.

All steps are narrow projections and filters: they run in the same stage as
the scan, inside whole-stage code generation, and add no shuffle.

A raw line is valid when it has a customer (CustomerID neither NULL nor ''),
is not a cancellation (InvoiceNo present and not starting with upper-case
'C'), and has a quantity that rounds to an integer > 0 and a finite price > 0.
The customer test reads the raw text, so 'unknown' passes and becomes a clean
line with a NULL CustomerID. The date is never tested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.parsing import NUMBER_PATTERN, days_to_timestamp, parse_double, parse_int
from basketlens.schemas import WORKBOOK_COLUMNS

CANCELLATION_PREFIX = "C"

# Reasons a raw line is rejected, in reporting order.
REJECT_REASONS = ("missing_customer", "missing_invoice", "cancelled", "bad_quantity", "bad_price")


# Every raw number parsed once, as extra columns of the raw lines.
_QTY, _PRICE, _CUST, _DAYS = "__qty", "__price", "__cust", "__days"


def typed_lines(raw: DataFrame, amounts_only: bool = False) -> DataFrame:
    """Raw lines plus each number column parsed once.

    ``amounts_only`` parses just Quantity and UnitPrice, which is all that the
    validity tests need; the date is then not even read.

    Parsing is a regular-expression scan of the text, and the date
    conversion reads the parsed value several times. The parsed values come
    out of a one-row generator (``inline`` of a one-element array): the
    optimizer keeps filters on generated columns above the generator, so a
    later test such as ``InvoiceDate IS NOT NULL`` reads the parsed value
    instead of being pushed below it with the parse copied in once per
    reference. The raw-text test for a customer still reaches the Parquet reader.
    """
    parsed = [parse_int("Quantity").alias(_QTY), parse_double("UnitPrice").alias(_PRICE)]
    if not amounts_only:
        parsed += [parse_int("CustomerID").alias(_CUST), parse_double("InvoiceDate").alias(_DAYS)]
    return raw.select("*", F.inline(F.array(F.struct(*parsed))))


def cast_transactions(raw: DataFrame) -> DataFrame:
    """Quantity and CustomerID as int, UnitPrice as double; unparseable text becomes NULL.

    No line is dropped and the other five workbook columns are unchanged.
    """
    return raw.select(
        "InvoiceNo",
        "StockCode",
        "Description",
        parse_int("Quantity").alias("Quantity"),
        "InvoiceDate",
        parse_double("UnitPrice").alias("UnitPrice"),
        parse_int("CustomerID").alias("CustomerID"),
        "Country",
    )


def convert_serial_dates(raw: DataFrame, column: str = "InvoiceDate") -> DataFrame:
    """The eight workbook columns with ``column`` turned from serial days into a timestamp."""
    parsed = raw.select(*WORKBOOK_COLUMNS, parse_double(column).alias(_DAYS))
    return parsed.select(
        *[days_to_timestamp(_DAYS).alias(c) if c == column else F.col(c) for c in WORKBOOK_COLUMNS]
    )


def checks() -> dict[str, Column]:
    """Each validity test over :func:`typed_lines` as a boolean that is never NULL."""
    cust = F.col("CustomerID")
    inv = F.col("InvoiceNo")
    return {
        "missing_customer": cust.isNull() | (cust == F.lit("")),
        "missing_invoice": inv.isNull(),
        "cancelled": F.coalesce(inv.startswith(CANCELLATION_PREFIX), F.lit(False)),
        "bad_quantity": F.coalesce(F.col(_QTY) <= F.lit(0), F.lit(True)),
        "bad_price": F.coalesce(F.col(_PRICE) <= F.lit(0.0), F.lit(True)),
    }


def valid_line() -> Column:
    """True for a line of :func:`typed_lines` that passes all four cleaning tests."""
    c = checks()
    failed = c["missing_customer"]
    for name in REJECT_REASONS[1:]:
        failed = failed | c[name]
    return ~failed


def invalid_amount() -> Column:
    """Parsed quantity <= 0 or parsed price <= 0 on :func:`typed_lines`; unparseable alone does not count."""
    return F.coalesce(F.col(_QTY) <= F.lit(0), F.lit(False)) | F.coalesce(F.col(_PRICE) <= F.lit(0.0), F.lit(False))


def line_total() -> Column:
    """Quantity x UnitPrice of a line of :func:`typed_lines`, unrounded."""
    return F.col(_QTY).cast("double") * F.col(_PRICE)


def filter_valid_lines(raw: DataFrame) -> DataFrame:
    """The raw lines that pass cleaning, as delivered (eight workbook columns, repeats kept)."""
    return typed_lines(raw, amounts_only=True).where(valid_line()).select(*WORKBOOK_COLUMNS)


def clean_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The typed clean line table: valid lines, typed, dated, with TotalPrice.

    TotalPrice is Quantity x UnitPrice, unrounded. Columns listed in ``keep``
    (such as ``source_file``) are carried after TotalPrice. The text test for a customer
    reaches the Parquet reader as a pushed filter.
    """
    return (
        typed_lines(raw)
        .where(valid_line())
        .select(
            "InvoiceNo",
            "StockCode",
            "Description",
            F.col(_QTY).alias("Quantity"),
            days_to_timestamp(_DAYS).alias("InvoiceDate"),
            F.col(_PRICE).alias("UnitPrice"),
            F.col(_CUST).alias("CustomerID"),
            "Country",
            line_total().alias("TotalPrice"),
            *keep,
        )
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Quarantine: every raw line cleaning drops, with all the tests it fails, in order.

    The reasons array is never empty, and rejected plus clean lines add up to
    all raw lines.
    """
    c = checks()
    reasons = F.filter(
        F.array(*[F.when(c[r], F.lit(r)) for r in REJECT_REASONS]),
        lambda x: x.isNotNull(),
    )
    return (
        typed_lines(raw, amounts_only=True)
        .where(~valid_line())
        .select(*WORKBOOK_COLUMNS, "source_file", reasons.alias("reasons"))
    )


# Equivalent SQL (DuckDB) over the raw table ``invoice_lines``. The number rule
# is the same pattern as the Spark expressions.
_NUM = "NULLIF(regexp_extract({c}, '" + NUMBER_PATTERN + "', 1), '')"


def _int_sql(c: str) -> str:
    return f"TRY_CAST(ROUND(TRY_CAST({_NUM.format(c=c)} AS DECIMAL(38,18)), 0) AS INTEGER)"


def _double_sql(c: str) -> str:
    x = f"TRY_CAST({_NUM.format(c=c)} AS DOUBLE)"
    return f"(CASE WHEN isfinite({x}) THEN {x} END)"


def _date_sql(c: str) -> str:
    x = _double_sql(c)
    return (
        f"(CASE WHEN {x} BETWEEN 0 AND 2958465 THEN TIMESTAMP '1899-12-30' + "
        f"to_seconds(CAST(ROUND({x} * 86400.0) AS BIGINT)) END)"
    )


VALID_LINE_SQL = (
    "(CustomerID IS NOT NULL AND CustomerID <> '' AND InvoiceNo IS NOT NULL "
    "AND NOT starts_with(InvoiceNo, 'C') "
    f"AND COALESCE({_int_sql('Quantity')} > 0, FALSE) "
    f"AND COALESCE({_double_sql('UnitPrice')} > 0, FALSE))"
)

CAST_TRANSACTIONS_SQL = f"""
SELECT InvoiceNo, StockCode, Description, {_int_sql('Quantity')} AS Quantity, InvoiceDate,
       {_double_sql('UnitPrice')} AS UnitPrice, {_int_sql('CustomerID')} AS CustomerID, Country
FROM invoice_lines
"""

CONVERT_SERIAL_DATES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, {_date_sql('InvoiceDate')} AS InvoiceDate,
       UnitPrice, CustomerID, Country
FROM invoice_lines
"""

FILTER_VALID_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines WHERE {VALID_LINE_SQL}
"""

CLEAN_TRANSACTIONS_SQL = f"""
SELECT InvoiceNo, StockCode, Description, {_int_sql('Quantity')} AS Quantity,
       {_date_sql('InvoiceDate')} AS InvoiceDate, {_double_sql('UnitPrice')} AS UnitPrice,
       {_int_sql('CustomerID')} AS CustomerID, Country,
       CAST({_int_sql('Quantity')} AS DOUBLE) * {_double_sql('UnitPrice')} AS TotalPrice
FROM invoice_lines WHERE {VALID_LINE_SQL}
"""

REJECTED_LINES_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       source_file,
       list_filter([
         CASE WHEN CustomerID IS NULL OR CustomerID = '' THEN 'missing_customer' END,
         CASE WHEN InvoiceNo IS NULL THEN 'missing_invoice' END,
         CASE WHEN starts_with(InvoiceNo, 'C') THEN 'cancelled' END,
         CASE WHEN COALESCE({_int_sql('Quantity')} <= 0, TRUE) THEN 'bad_quantity' END,
         CASE WHEN COALESCE({_double_sql('UnitPrice')} <= 0, TRUE) THEN 'bad_price' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM invoice_lines WHERE NOT {VALID_LINE_SQL}
"""

# The clean table as a CTE body, for reference queries built on it.
CLEAN_CTE = f"clean AS ({CLEAN_TRANSACTIONS_SQL})"
