"""Trace cancelled lines to the purchases they reverse.

Cleaning drops cancellations without netting them against revenue; this shows
which purchase each one most likely takes back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.parsing import days_to_timestamp
from basketlens.operators.cleaning import (
    _CUST,
    _DAYS,
    _QTY,
    CANCELLATION_PREFIX,
    CLEAN_CTE,
    _date_sql,
    _double_sql,
    _int_sql,
    line_total,
    typed_lines,
    valid_line,
)
from basketlens.operators.rfm import days_between

_PRODUCT = ["CustomerID", "StockCode"]


def _by_bit(lines: DataFrame, number: str, value: int) -> DataFrame:
    """One row for each of the lower 31 bits of ``number`` that equals ``value``, with the bits above it."""
    rows = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(30))).alias("bit"))
    above = F.call_function("shiftright", F.col(number), F.col("bit") + 1)
    return rows.where(F.getbit(number, F.col("bit")) == value).withColumn("above", above)


def _latest_purchases(needs: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each need, the latest purchase up to its date of more than ``over`` pieces.

    A quantity is larger than ``over`` exactly if, at some bit, it has a 1 where
    ``over`` has a 0 and both agree on all higher bits. Rows are therefore dealt
    by bit and higher bits, where every earlier purchase fits, and a running
    maximum finds the latest. No cancellation meets all purchases of its
    customer, so the work stays proportional to the lines.
    """
    purchase = F.struct("InvoiceDate", "InvoiceNo")
    bought = _by_bit(purchases, "Quantity", 1).select(
        *_PRODUCT, "bit", "above", "InvoiceDate", F.lit(None).cast("long").alias("over"), purchase.alias("purchase")
    )
    asked = _by_bit(needs, "over", 0).select(*_PRODUCT, "bit", "above", "InvoiceDate", "over")
    so_far = Window.partitionBy(*_PRODUCT, "bit", "above").orderBy("InvoiceDate")
    rows = bought.unionByName(asked, allowMissingColumns=True)
    found = rows.withColumn("purchase", F.max("purchase").over(so_far)).where(F.col("over").isNotNull())
    return found.groupBy(*_PRODUCT, "InvoiceDate", "over").agg(F.max("purchase").alias("purchase"))


def match_cancellations(raw: DataFrame) -> DataFrame:
    """Every cancelled raw line with the latest purchase it can reverse, repeats kept.

    That is the latest clean line of the same customer and product, not after
    the cancellation, of at least as many pieces; ties go to the largest
    invoice number. Each line is matched on its own. Lines without a customer,
    product, date or quantity match nothing.
    """
    pieces: Column = F.abs(F.col("Quantity").cast("long"))
    is_cancelled = F.col("InvoiceNo").startswith(CANCELLATION_PREFIX)
    # Both kinds of line are read several times below: type them once and write them.
    typed = typed_lines(raw).select(
        "InvoiceNo",
        F.col(_CUST).alias("CustomerID"),
        "StockCode",
        days_to_timestamp(_DAYS).alias("InvoiceDate"),
        F.col(_QTY).alias("Quantity"),
        F.abs(line_total()).alias("value"),
        valid_line().alias("bought"),
    )
    lines = typed.where(is_cancelled | F.col("bought")).checkpoint(eager=True)
    cancelled = (
        lines.where(is_cancelled)
        .drop("bought")
        # Clean quantities are at least 1, so a cancelled quantity of 0 asks for the same as 1.
        .withColumn("over", F.when(pieces > 0, pieces - 1).when(pieces == 0, pieces))
    )
    needs = cancelled.select(*_PRODUCT, "InvoiceDate", "over").dropna().distinct()
    purchases = (
        lines.where("bought")
        .select(*_PRODUCT, "InvoiceDate", "InvoiceNo", F.col("Quantity").cast("long").alias("Quantity"))
        .dropna()
        .join(needs.select(*_PRODUCT), _PRODUCT, "left_semi")
    )
    return cancelled.join(_latest_purchases(needs, purchases), [*_PRODUCT, "InvoiceDate", "over"], "left").select(
        "InvoiceNo",
        "CustomerID",
        "StockCode",
        "InvoiceDate",
        "Quantity",
        "value",
        F.col("purchase.InvoiceNo").alias("purchase_invoice"),
        F.col("purchase.InvoiceDate").alias("purchase_date"),
        days_between(F.col("purchase.InvoiceDate"), F.col("InvoiceDate")).alias("days_between"),
    )


# Equivalent SQL (DuckDB): all purchases of each cancellation's customer and product, then the latest.
MATCH_CANCELLATIONS_SQL = f"""WITH {CLEAN_CTE},
cancelled AS (
  SELECT ROW_NUMBER() OVER () AS line, InvoiceNo, {_int_sql('CustomerID')} AS CustomerID, StockCode,
         {_date_sql('InvoiceDate')} AS InvoiceDate, {_int_sql('Quantity')} AS Quantity,
         ABS(CAST({_int_sql('Quantity')} AS DOUBLE) * {_double_sql('UnitPrice')}) AS value
  FROM invoice_lines WHERE starts_with(InvoiceNo, 'C')),
found AS (
  SELECT c.line, MAX({{'at': p.InvoiceDate, 'invoice': p.InvoiceNo}}) AS purchase
  FROM cancelled c JOIN clean p ON p.CustomerID = c.CustomerID AND p.StockCode = c.StockCode
    AND p.InvoiceDate <= c.InvoiceDate AND p.Quantity >= ABS(CAST(c.Quantity AS BIGINT))
  GROUP BY c.line)
SELECT c.InvoiceNo, c.CustomerID, c.StockCode, c.InvoiceDate, c.Quantity, c.value,
       f.purchase.invoice AS purchase_invoice, f.purchase.at AS purchase_date,
       CAST(CAST(c.InvoiceDate AS DATE) - CAST(f.purchase.at AS DATE) AS BIGINT) AS days_between
FROM cancelled c LEFT JOIN found f ON c.line = f.line"""
