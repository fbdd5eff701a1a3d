"""Declared schemas of the raw, clean and customer master tables.

Raw lines are read with a declared all-text schema and never with type
inference: invoice numbers mix digits and letters, and dirty cells must reach
the cleaning step as they were delivered.
"""

from __future__ import annotations

from pyspark.sql import types as T

WORKBOOK_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

WORKBOOK_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in WORKBOOK_COLUMNS])

RAW_LINE_SCHEMA = T.StructType(
    list(WORKBOOK_SCHEMA.fields)
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType(), True),
        T.StructField("StockCode", T.StringType(), True),
        T.StructField("Description", T.StringType(), True),
        T.StructField("Quantity", T.IntegerType(), True),
        T.StructField("InvoiceDate", T.TimestampNTZType(), True),
        T.StructField("UnitPrice", T.DoubleType(), True),
        T.StructField("CustomerID", T.IntegerType(), True),
        T.StructField("Country", T.StringType(), True),
        T.StructField("TotalPrice", T.DoubleType(), True),
    ]
)

MASTER_COLUMNS = (
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "R_Score",
    "F_Score",
    "M_Score",
    "RFM_Segment_Code",
    "Segment",
    "AOV",
    "Monthly_Purchase_Rate",
    "Predicted_CLV",
    "Tenure_Days",
    "Churn_Status",
)

MASTER_SCHEMA = T.StructType(
    [
        T.StructField("CustomerID", T.IntegerType(), True),
        T.StructField("Recency", T.LongType(), True),
        T.StructField("Frequency", T.LongType(), True),
        T.StructField("Monetary", T.DoubleType(), True),
        T.StructField("R_Score", T.LongType(), True),
        T.StructField("F_Score", T.LongType(), True),
        T.StructField("M_Score", T.LongType(), True),
        T.StructField("RFM_Segment_Code", T.StringType(), True),
        T.StructField("Segment", T.StringType(), True),
        T.StructField("AOV", T.DoubleType(), True),
        T.StructField("Monthly_Purchase_Rate", T.DoubleType(), True),
        T.StructField("Predicted_CLV", T.DoubleType(), True),
        T.StructField("Tenure_Days", T.LongType(), True),
        T.StructField("Churn_Status", T.StringType(), True),
    ]
)
