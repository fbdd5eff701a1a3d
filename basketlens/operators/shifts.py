"""Weeks in which a product's price or demand moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.products import product_lines

MIN_WEEKS = 26
CUT_PENALTY = 3.0
MIN_NOISE = 0.0001


def cut_series(values: np.ndarray, penalty: float = CUT_PENALTY, min_noise: float = MIN_NOISE) -> list[int]:
    """Where to cut a series into runs of one level each: the first position of every run but the first.

    The squared deviations from the runs' means, plus ``penalty`` x noise x
    ln(length) for each cut, sum to the least possible. Noise is half the mean
    squared difference of neighbours, at least ``min_noise``. Of equal sums the
    fewest cuts win, then the earliest.
    """
    n = len(values)
    if n < 2:
        return []
    noise = max(float(np.mean(np.diff(values) ** 2)) / 2, min_noise)
    cost_of_cut = penalty * noise * np.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    # From the back: the best cuts of each tail, given where its first run ends.
    best, cuts, end = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        total = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + best[ends]
        total[:-1] += cost_of_cut
        count = cuts[ends] + (ends < n)
        equal = np.flatnonzero(total <= total.min() + 1e-10)
        chosen = equal[np.argmin(count[equal])]
        best[i], cuts[i], end[i] = total[chosen], count[chosen], ends[chosen]
    found, at = [], end[0]
    while at < n:
        found.append(int(at))
        at = end[at]
    return found


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("week")
    values = series["value"].to_numpy()
    cuts = cut_series(values)
    levels = [run.mean() for run in np.split(values, cuts)]
    return pd.DataFrame(
        {
            "StockCode": series["StockCode"].iloc[0],
            "measure": series["measure"].iloc[0],
            "week": series["week"].iloc[cuts].to_numpy(),
            "level_before": levels[:-1],
            "level_after": levels[1:],
        }
    )


def weekly_series(tx: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Per product, the logarithms of weekly demand and of the median price: ``StockCode, measure, week, value``.

    Weeks start on Monday, and only whole weeks between the first and the last
    invoice count. Demand is 0 in weeks without sales; the price has no value
    there. Products sold in fewer than ``min_weeks`` weeks are left out.
    """
    dated = tx.where(F.col("InvoiceDate").isNotNull())
    monday = lambda day: F.to_date(F.date_trunc("week", day))
    lines = product_lines(dated).groupBy("StockCode", monday(F.col("InvoiceDate")).alias("week"))
    weeks = lines.agg(F.sum("Quantity").alias("pieces"), F.median("UnitPrice").alias("price"))
    ends = dated.agg(F.to_date(F.min("InvoiceDate")).alias("first"), F.to_date(F.max("InvoiceDate")).alias("last")).first()
    if ends["first"] is None:
        first = last = F.lit(None).cast("date")
    else:
        first, last = monday(F.date_add(F.lit(ends["first"]), 6)), F.date_sub(monday(F.date_add(F.lit(ends["last"]), 1)), 7)
    weeks = weeks.where(F.col("week").between(first, last))
    # One row for each product and week with sales is left: a few hundred for each product at most.
    by_week = F.map_from_entries(F.collect_list(F.struct("week", F.struct("pieces", "price"))))
    products = weeks.groupBy("StockCode").agg(by_week.alias("sold")).where(F.size("sold") >= min_weeks)
    calendar = products.select("StockCode", "sold", F.explode(F.sequence(first, last, F.expr("INTERVAL 7 DAY"))).alias("week"))
    sold = F.try_element_at("sold", F.col("week"))
    both = F.array(
        F.struct(F.lit("demand").alias("measure"), F.log1p(F.coalesce(sold["pieces"], F.lit(0)).cast("double")).alias("value")),
        F.struct(F.lit("price").alias("measure"), F.log(sold["price"]).alias("value")),
    )
    return calendar.select("StockCode", "week", F.inline(both)).where(F.col("value").isNotNull())


def product_shifts(tx: DataFrame) -> DataFrame:
    """Each shift of a product's weekly demand or price, with the mean logarithm before and after it.

    ``week`` is the first week at the new level. See :func:`weekly_series` for
    the values and :func:`cut_series` for what counts as a shift. Each task holds
    one weekly series at a time.
    """
    columns = "StockCode string, measure string, week date, level_before double, level_after double"
    return weekly_series(tx).groupBy("StockCode", "measure").applyInPandas(_shifts, columns)
