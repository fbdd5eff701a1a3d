"""Money arithmetic that gives the same answer on any partitioning.

Summing doubles depends on the order the values arrive in, which changes with
partitioning and can flip a tile boundary or a cent. Amounts are therefore
summed in ten-thousandths of a pound. Ordinary amounts are whole numbers of
those, and sums of whole doubles are exact in any order up to about 900
billion pounds. Finer or larger amounts keep their value and are added like
any doubles: nothing is capped or rounded away, and no sum can overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SCALE = 10000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_units(c: Column | str) -> Column:
    """A money amount in ten-thousandths as a double, whole where it is one but for floating-point noise."""
    x = _col(c).cast("double") * F.lit(float(MONEY_SCALE))
    return F.when(F.abs(x - F.rint(x)) <= F.lit(1e-14) * F.abs(x), F.rint(x)).otherwise(x)


def units_to_money(c: Column | str) -> Column:
    """Ten-thousandths back to a money amount."""
    return _col(c).cast("double") / F.lit(float(MONEY_SCALE))


def money_sum(c: Column | str) -> Column:
    """Exact, order-independent sum of a money column, as a double; NULL over no values."""
    return units_to_money(F.sum(money_units(c)))


def money_mean(c: Column | str) -> Column:
    """Mean of a money column: the exact sum divided by the count of non-NULL values."""
    return F.try_divide(money_sum(c), F.count(_col(c)).cast("double"))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a non-negative double half up: ``floor(x * 10^places + 0.5) / 10^places``.

    Spark's ``round`` works on the decimal expansion of the double, so 1.005
    becomes 1.01 although the double is slightly below 1.005. This form works
    on the double itself and gives 1.0.
    """
    scale = float(10**places)
    scaled = _col(c) * F.lit(scale)
    # Doubles from 2^53 on are whole already, and too large to turn into a long.
    return F.when(scaled < F.lit(2.0**53), F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(scale)).otherwise(_col(c))


def percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * _col(part).cast("double"), _col(whole).cast("double"))
