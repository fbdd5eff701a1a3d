"""Lenient parsing of workbook text into numbers and timestamps.

Every raw cell arrives as text. These helpers turn that text into typed
values with built-in Spark expressions only, so they stay inside whole-stage
code generation and never call back into Python.

Accepted number text: optional outer white space around a plain decimal or an
exponent form (``12``, ``-2.5``, ``.5``, ``1e3``). Anything else, including
``NaN``, ``inf``, ``2,58`` and ``£2.5``, parses to NULL.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number with optional outer white space; group 1 is the number itself.
NUMBER_PATTERN = r"^[ \t\n\r\f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r\f]*$"

# Workbook serial dates count days from this midnight.
SERIAL_EPOCH = datetime.datetime(1899, 12, 30)
# The largest serial that is still a valid date (9999-12-31).
MAX_SERIAL_DAY = 2958465
SECONDS_PER_DAY = 86400

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_text(c: Column | str) -> Column:
    """The number inside ``c`` with white space stripped, or NULL if ``c`` is not a number."""
    return F.nullif(F.regexp_extract(_col(c), NUMBER_PATTERN, 1), F.lit(""))


def parse_int(c: Column | str) -> Column:
    """Parse text to an int, rounding halves away from zero; NULL outside the 32-bit range.

    The value goes through an exact decimal so that ``2.5`` gives 3 and
    ``-2.5`` gives -3, and text that does not fit a decimal gives NULL.
    """
    exact = number_text(c).try_cast("decimal(38,18)")
    return F.round(exact, 0).try_cast("int")


def parse_double(c: Column | str) -> Column:
    """Parse text to a finite double; NULL for non-numbers and for overflow to infinity.

    ``nullif`` evaluates its argument once, so the text is scanned once.
    """
    x = number_text(c).try_cast("double")
    return F.nullif(F.nullif(x, F.lit(_INF)), F.lit(-_INF))


def timestamp_ntz_literal(value: datetime.datetime | None) -> Column:
    """A timestamp-without-time-zone literal from a naive datetime.

    Built from its ISO text, so neither the session nor the local time zone
    can shift it (a plain datetime literal is read as local time).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def days_to_timestamp(days: Column | str) -> Column:
    """Fractional days since 1899-12-30 (already a double) to a timestamp without time zone.

    Rounded to the nearest whole second, halves away from zero; values
    outside 0 to 2958465 days give NULL. Pass a column that is already
    parsed: the value is read several times.
    """
    d = _col(days)
    x = d * F.lit(float(SECONDS_PER_DAY))
    whole = F.floor(x)
    seconds = whole + F.when(x - whole >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0))
    epoch = timestamp_ntz_literal(SERIAL_EPOCH)
    return F.when(
        (d >= F.lit(0.0)) & (d <= F.lit(float(MAX_SERIAL_DAY))),
        F.timestamp_add("SECOND", seconds, epoch),
    )


def serial_to_timestamp(c: Column | str) -> Column:
    """Serial-day text to a timestamp without time zone (see :func:`days_to_timestamp`).

    Inside one expression the text is parsed for each use; frames should
    parse once with :func:`parse_double` and then call :func:`days_to_timestamp`.
    """
    return days_to_timestamp(parse_double(c))
