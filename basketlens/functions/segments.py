"""RFM segment rules.

A customer's three scores (recency R, frequency F, spend M, each 1 to 5 with
5 best) map to one of nine labels. Rules are tried in order and the first
match wins, so earlier rules shadow later ones: code 111 is Hibernating and
Lost only covers 113, 114 and 115.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine segment rules in evaluation order: (label, R bound, F bound, M bound).
# A bound is (">=", k), ("<=", k) or None for "any score".
SEGMENT_RULES = (
    ("Champions", (">=", 4), (">=", 4), (">=", 4)),
    ("Loyal Customers", (">=", 3), (">=", 3), (">=", 3)),
    ("New Customers", (">=", 4), ("<=", 2), None),
    ("Potential Loyalist", (">=", 3), ("<=", 2), ("<=", 2)),
    ("At Risk", ("<=", 2), (">=", 4), (">=", 4)),
    ("Cant Lose Them", ("<=", 2), (">=", 3), None),
    ("Hibernating", ("<=", 2), ("<=", 2), ("<=", 2)),
    ("Lost", ("<=", 1), ("<=", 1), None),
)
FALLBACK_SEGMENT = "Others"
SEGMENT_LABELS = tuple(rule[0] for rule in SEGMENT_RULES) + (FALLBACK_SEGMENT,)


def _bound(score: Column, bound) -> Column | None:
    if bound is None:
        return None
    op, k = bound
    return score >= F.lit(k) if op == ">=" else score <= F.lit(k)


def segment_label(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """The segment label for three score columns, as one chained CASE expression."""
    scores = [F.col(x) if isinstance(x, str) else x for x in (r, f, m)]
    expr = None
    for label, *bounds in SEGMENT_RULES:
        tests = [t for t in (_bound(s, b) for s, b in zip(scores, bounds)) if t is not None]
        cond = tests[0]
        for t in tests[1:]:
            cond = cond & t
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(FALLBACK_SEGMENT))


def segment_code(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """The three scores written as digits in R, F, M order, e.g. ``'455'``."""
    cols = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in (r, f, m)]
    return F.concat_ws("", *cols)


def segment_label_python(r: int, f: int, m: int) -> str:
    """Plain-Python form of :func:`segment_label`, for checks and small lookups."""
    for label, *bounds in SEGMENT_RULES:
        ok = True
        for score, bound in zip((r, f, m), bounds):
            if bound is None:
                continue
            op, k = bound
            ok = ok and (score >= k if op == ">=" else score <= k)
        if ok:
            return label
    return FALLBACK_SEGMENT


def segment_case_sql(r: str = "R_Score", f: str = "F_Score", m: str = "M_Score") -> str:
    """The same rules as a SQL CASE expression, for reference queries."""
    parts = []
    for label, *bounds in SEGMENT_RULES:
        tests = [f"{col} {b[0]} {b[1]}" for col, b in zip((r, f, m), bounds) if b is not None]
        parts.append(f"WHEN {' AND '.join(tests)} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{FALLBACK_SEGMENT}' END"
