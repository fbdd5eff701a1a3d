"""basketlens: customer analytics on Spark for retail invoice lines.

Raw invoice lines go in; out come data-quality counts, clean typed lines,
recency/frequency/spend scores and segments, lifetime value, churn flags, a
customer master table, cross-filterable dashboard measures and reports.
Every step is a DataFrame transformation that runs on Spark.
"""

__version__ = "0.1.0"
