"""A small hand-checked set of raw invoice lines and the results derived from them by hand.

The rows are made up for the tests. Serial dates are days since 1899-12-30:
40586.5 is 2011-02-12 12:00 and 40886.25 is 2011-12-09 06:00.
"""

import datetime

from basketlens.schemas import RAW_LINE_SCHEMA

LOADED = datetime.datetime(2012, 1, 1)

RAW = [
    ("1001", "A", "mug", "10", "40586.5", "5.0", "1", "UK"),
    ("1002", "B", "lamp", "5", "40786.5", "20.0", "1", "UK"),
    ("1003", "A", "mug", "20", "40886.25", "5.0", "1", "FR"),
    ("1003", "B", "lamp", "10", "40886.25", "20.0", "1", "FR"),
    ("1004", "A", "mug", "2", "40885.75", "5.0", "2", "UK"),
    ("1005", "B", "lamp", "3", "40786.5", "20.0", "3", "UK"),
    ("1006", "B", "lamp", "3", "40796.5", "20.0", "3", "UK"),
    ("1007", "B", "lamp", "5", "40735.5", "20.0", "4", "DE"),
    ("1008", "B", "lamp", "5", "40795.5", "20.0", "4", "DE"),
    ("1009", "B", "lamp", "8", "40600.5", "20.0", "5", "UK"),
    ("1010", "A", "mug", "1", "40700.5", "5.0", "6", "UK"),
    ("1010", "A", "mug", "1", "40700.5", "5.0", "6", "UK"),
    ("1011", "A", "mug", "6", "40856.5", "5.0", "7.0", "UK"),
    ("C1012", "A", "mug", "-2", "40887.5", "5.0", "1", "UK"),
    ("1013", "A", "mug", "1", "40800.5", "5.0", None, "UK"),
    ("1014", "A", "mug", "1", "40800.5", "0", "", "UK"),
    ("1015", "A", "mug", "n/a", "40800.5", "5.0", "2", "UK"),
    (None, "A", "mug", "1", "40800.5", "5.0", "2", "UK"),
]

# CustomerID, Recency, Frequency, Monetary, code, Segment, AOV, rate, Predicted_CLV, Tenure_Days, Churn_Status
MASTER = [
    (1, 0, 3, 450.0, "555", "Champions", 150.0, 0.3, 540.0, 300, "Active"),
    (2, 1, 1, 10.0, "411", "New Customers", 10.0, 1.0, 120.0, 0, "Active"),
    (3, 90, 2, 120.0, "232", "Cant Lose Them", 60.0, 2.0, 1440.0, 10, "Active"),
    (4, 91, 2, 200.0, "244", "At Risk", 100.0, 1.0, 1200.0, 60, "Churned"),
    (5, 286, 1, 160.0, "113", "Lost", 160.0, 1.0, 1920.0, 0, "Churned"),
    (6, 186, 1, 10.0, "121", "Hibernating", 10.0, 1.0, 120.0, 0, "Churned"),
    (7, 30, 1, 30.0, "322", "Potential Loyalist", 30.0, 1.0, 360.0, 0, "Active"),
]


def raw_frame(spark, rows=RAW):
    return spark.createDataFrame([(*r, "made-up/file.xlsx", LOADED) for r in rows], RAW_LINE_SCHEMA)
