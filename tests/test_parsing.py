import datetime

import pytest
from pyspark.sql import functions as F

from basketlens.functions.money import round_half_up
from basketlens.functions.parsing import parse_double, parse_int, serial_to_timestamp

INTS = {
    "2.5": 3,
    "-2.5": -3,
    "12345.0": 12345,
    " 12345 ": 12345,
    "1e3": 1000,
    "0.4": 0,
    "3000000000": None,
    "unknown": None,
    "n/a": None,
    "1 dozen": None,
    "?": None,
    "": None,
    None: None,
    "NaN": None,
}

DOUBLES = {
    "2.21": 2.21,
    " 4.5 ": 4.5,
    "1e-2": 0.01,
    "2,58": None,
    "£2.5": None,
    "NaN": None,
    "inf": None,
    "-inf": None,
    "Infinity": None,
    "1e400": None,
    "1d": None,
    None: None,
}

DATES = {
    "44440.5": datetime.datetime(2021, 9, 1, 12, 0),
    "0.25": datetime.datetime(1899, 12, 30, 6, 0),
    "44440.5680555556": datetime.datetime(2021, 9, 1, 13, 38),
    "2958465": datetime.datetime(9999, 12, 31),
    "1e30": None,
    "-1": None,
    "2021-11-10 15:51": None,
    None: None,
}


def _apply(spark, values, fn):
    df = spark.createDataFrame([(k,) for k in values], "s string")
    return {r["s"]: r["v"] for r in df.select("s", fn("s").alias("v")).collect()}


@pytest.mark.parametrize("table,fn", [(INTS, parse_int), (DOUBLES, parse_double), (DATES, serial_to_timestamp)])
def test_parsing(spark, table, fn):
    got = _apply(spark, table, fn)
    for text, want in table.items():
        assert got[text] == want, text


def test_round_half_up_uses_the_double_itself(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,), (10.0,)], "x double")
    got = [r[0] for r in df.select(round_half_up("x", 2)).collect()]
    # 2.675 * 100 is exactly 267.5 as a double, while 1.005 * 100 falls just below 100.5.
    assert got == [1.0, 2.68, 0.13, 10.0]


def test_serial_dates_do_not_depend_on_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = _apply(spark, DATES, serial_to_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for text, want in DATES.items():
        assert got[text] == want, text
