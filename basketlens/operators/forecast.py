"""Revenue forecasts by country, with error bands, tested on the last known months."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.money import money_sum
from basketlens.operators.reports import invoice_month

HORIZON = 3
SEASON = 12
#: Weights of the newest month that are tried for the level.
WEIGHTS = (0.1, 0.2, 0.3, 0.5, 0.7)
#: Standard deviations on either side that hold 80% of normal errors.
BAND = 1.2816


def _seasonal_factors(values: np.ndarray) -> np.ndarray:
    """How each month of the year compares with its year's mean; 1 throughout until two years are known."""
    years = len(values) // SEASON
    if years < 2:
        return np.ones(SEASON)
    whole = values[len(values) - years * SEASON :].reshape(years, SEASON)
    factors = whole.sum(axis=0) / max(whole.sum() / SEASON, 1e-9)
    # Half of the way to 1, as a factor rests on few years. The first factor belongs to the oldest month kept.
    return np.roll((1 + factors) / 2, (len(values) - years * SEASON) % SEASON)


def forecast_series(values: np.ndarray, horizon: int = HORIZON) -> tuple[np.ndarray, np.ndarray]:
    """Forecasts of the ``horizon`` values after a monthly series, and their standard errors.

    The level is halfway between an exponentially weighted mean and that of the last
    three months, after seasonal factors where two years are known. The weight is the
    one that would have forecast the known months best, and the errors made then
    give the standard errors.
    """
    values = np.asarray(values, float)
    factors = np.maximum(_seasonal_factors(values), 0.05)
    adjusted = values / factors[np.arange(len(values)) % SEASON]
    recent = [adjusted[max(0, at - HORIZON) : at].mean() for at in range(1, len(adjusted) + 1)]
    best = None
    for weight in WEIGHTS:
        smooth, errors = adjusted[0], []
        for at, value in enumerate(adjusted):
            # The first months weigh alike, as there is no level to start from.
            smooth += max(weight, 1 / (at + 1)) * (value - smooth)
            level = (smooth + recent[at]) / 2
            if at + 1 >= HORIZON:
                errors.extend(adjusted[at + 1 : at + 1 + horizon] - level)
        spread = np.asarray(errors) if errors else np.append(adjusted - level, level / 2)
        size = float(np.sqrt(np.mean(spread**2)))
        if best is None or size < best[0]:
            # Errors of a short history vary themselves.
            best = size, level, size * np.sqrt(1 + HORIZON / len(adjusted))
    _, level, size = best
    ahead = factors[np.arange(len(values), len(values) + horizon) % SEASON]
    return np.maximum(level * ahead, 0.0), size * ahead


def _forecast(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month")
    known = months["known"].to_numpy()
    values, errors = forecast_series(months["revenue"].to_numpy()[known], int((~known).sum()))
    found = months[~known][["run", "Country", "month"]].copy()
    found["forecast"] = values
    found["lower"], found["upper"] = np.maximum(values - BAND * errors, 0.0), values + BAND * errors
    found["actual"] = months["actual"].to_numpy()[~known]
    return found


def revenue_forecast(tx: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Revenue of each country for ``horizon`` months, with a band meant to hold 80% of outcomes.

    The run ``live`` knows all months but the latest, which may be incomplete, and
    ``test`` all but the ``horizon`` months before that too, whose ``actual``
    revenue it returns. Months without lines count as 0 from the first month of all.
    A country without revenue in a run's known months has no forecast in it. The lines
    are summed by month first, so a task holds one country's months.
    """
    sums = tx.where(F.col("InvoiceDate").isNotNull()).groupBy("Country", invoice_month().alias("month"))
    sums = sums.agg(money_sum("TotalPrice").alias("revenue")).checkpoint(eager=True)
    ends = sums.agg(F.min("month").alias("first"), F.add_months(F.max("month"), -1).alias("last"))
    runs = F.array(*[F.struct(F.lit(n).alias("run"), F.add_months("last", -k).alias("known_to")) for n, k in (("live", 0), ("test", horizon))])
    calendar = ends.select("first", F.inline(runs)).where("known_to >= first")
    month = F.explode(F.sequence("first", F.add_months("known_to", horizon), F.expr("INTERVAL 1 MONTH"))).alias("month")
    calendar = calendar.select("run", "known_to", month)
    # One list of a few months for each run.
    months = calendar.agg(F.collect_list(F.struct("run", "known_to", "month"))).scalar()
    sold = sums.groupBy("Country").agg(F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("sold"))
    rows = sold.select("Country", "sold", F.inline(months)).withColumn("revenue", F.try_element_at("sold", F.col("month")))
    known = F.col("month") <= F.col("known_to")
    zero = F.coalesce("revenue", F.lit(0.0))
    first_sale = F.array_min(F.map_keys("sold"))
    series = rows.where(first_sale <= F.col("known_to")).select(
        "run",
        "Country",
        "month",
        known.alias("known"),
        F.when(known, zero).alias("revenue"),
        F.when(~known & (F.col("run") == "test"), zero).alias("actual"),
    )
    columns = "run string, Country string, month date, forecast double, lower double, upper double, actual double"
    return series.groupBy("run", "Country").applyInPandas(_forecast, columns)
