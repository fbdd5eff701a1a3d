"""Purchase sequences, level shifts, customer summaries and repeated workbooks on small cases made up for the tests."""

import datetime
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from basketlens.operators import cleaning, overlap, reach, shifts
from basketlens.plans import refresh
from basketlens.schemas import RAW_LINE_SCHEMA
from basketlens.sources.raw import read_table

from helpers import data_root, rows_of

DAY = datetime.datetime(2021, 3, 1, 12)
CLEAN = "CustomerID int, StockCode string, InvoiceDate timestamp_ntz, Quantity int, UnitPrice double, Country string"


def bought(customer, code, day, pieces=1, price=1.0, country="France"):
    when = None if day is None else DAY + datetime.timedelta(days=day)
    return (customer, code, when, pieces, price, country)


def cut_by_trying_all(values):
    n = len(values)
    noise = max(np.mean(np.diff(values) ** 2) / 2, 0.0001)
    options = [c for k in range(n) for c in itertools.combinations(range(1, n), k)]
    cost = lambda cuts: sum(((r - r.mean()) ** 2).sum() for r in np.split(values, cuts)) + 3 * noise * math.log(n) * len(cuts)
    return list(min(options, key=lambda cuts: (round(cost(cuts), 9), len(cuts), cuts)))


def test_cuts_are_those_of_trying_all():
    random = np.random.default_rng(1)
    for n in (2, 3, 6, 11):
        for _ in range(25):
            values = np.repeat(random.integers(0, 4, n), random.integers(1, 5, n))[:n] + random.choice([0.0, 0.1]) * random.normal(size=n)
            assert shifts.cut_series(values) == cut_by_trying_all(values)
    assert shifts.cut_series(np.ones(1)) == shifts.cut_series(np.ones(40)) == []


def test_a_new_price_is_a_shift_and_a_lack_of_sales_one_of_demand(spark):
    # 2021-03-01 is a Monday. The last week is cut short, and one week has no sales of "a".
    lines = [bought(1, "a", 7 * w + d, 2, 1.0 if w < 20 else 3.0) for w in range(40) if w != 5 for d in (0, 3)]
    lines += [bought(1, "a", 280, 1000, 99.0), bought(1, "rare", 0), bought(1, "SHIP", 1), bought(1, "a", None)]
    tx = spark.createDataFrame(lines, CLEAN)
    weeks = shifts.weekly_series(tx).groupBy("StockCode", "measure").agg(F.count("*"), F.min("value"))
    assert rows_of(weeks) == [("a", "demand", 40, 0.0), ("a", "price", 39, 0.0)]
    price = rows_of(shifts.product_shifts(tx).where("measure = 'price'"))
    assert price == [("a", "price", DAY.date() + datetime.timedelta(weeks=20), 0.0, round(math.log(3), 6))]
    assert shifts.product_shifts(tx.limit(0)).isEmpty()


def test_blocks_cover_a_range_once(spark):
    ranges = [(a, a + n) for a in (-300, -1, 0, 5, 18262) for n in (0, 1, 6, 89, 700)]
    found = spark.createDataFrame(ranges, "a int, b int").select("a", "b", reach._blocks(F.col("a"), F.col("b")).alias("blocks"))
    for first, last, blocks in found.collect():
        days = sorted(d for k, b in blocks for d in range(b << k, (b + 1) << k))
        assert days == list(range(first, last + 1))


def test_summaries_grow_by_new_loads_and_count_within_five_percent(spark):
    raw = read_table(spark, f"{data_root()}/sf0.001", "invoice_lines")
    first = raw.agg(F.percentile_approx("loaded_at", 0.5)).first()[0]
    table = "summaries_in_two_loads"
    refresh.summarise_customers(raw.where(F.col("loaded_at") <= F.lit(first).cast("timestamp_ntz")), table)
    refresh.summarise_customers(raw, table)
    got = {r[:3]: r[3] for r in map(tuple, refresh.summarise_customers(raw, table).collect())}

    tx = cleaning.clean_transactions(raw).where("InvoiceDate IS NOT NULL")
    lines = tx.select(F.to_date("InvoiceDate"), "Country", "CustomerID").distinct().collect()
    days, countries = {r[0] for r in lines}, {r[1] for r in lines}
    assert set(got) == {(d, c, False) for d in days for c in countries} | {(d, None, True) for d in days}
    for day in sorted(days)[::40]:
        recent = [r for r in lines if datetime.timedelta(0) <= day - r[0] < datetime.timedelta(90) and r[2] is not None]
        for country in countries:
            exact = len({r[2] for r in recent if r[1] == country})
            assert abs(got[day, country, False] - exact) <= max(1, 0.05 * exact)
        exact = len({r[2] for r in recent})
        assert abs(got[day, None, True] - exact) <= max(1, 0.05 * exact)


def test_files_that_hold_half_of_another(spark):
    line = lambda n, file, customer="7": (str(n), "a", None, "2", "44000", "1.5", customer, "France", file, DAY)
    common = lambda file: [line(0, file)] * 2
    rows = common("x") + [line(n, "x") for n in (1, 2)]
    rows += common("y")[:1] + [line(n, "y") for n in (1, 3, 4, 5)]
    rows += common("z") + [line(1, "z", ""), line(2, "z", None)]
    rows += [line("C1", "p"), line("C1", "q"), line(9, "q")]
    got = rows_of(overlap.repeated_workbooks(spark.createDataFrame(rows, RAW_LINE_SCHEMA)))
    # Lines 0 and 1 are in x and y; both copies of line 0 are in x and z. A cancelled line has no revenue.
    assert got == [
        ("p", "q", 1, 1, 1.0, 0.0),
        ("q", "p", 2, 1, 0.5, 0.0),
        ("x", "y", 4, 2, 0.5, 6.0),
        ("x", "z", 4, 2, 0.5, 6.0),
        ("z", "x", 4, 2, 0.5, 6.0),
    ]


def test_a_workbook_delivered_twice_leaves_one_group_of_lines(spark):
    line = lambda n, file: (str(n), "a", None, "2", "44000", "1.5", "7", "France", file, DAY)
    rows = [line(n, file) for file in ("x", "x.again") for n in range(300)] + [line(n, "y") for n in range(299, 400)]
    groups = overlap.repeated_lines(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    held = {tuple(map(tuple, g.held_by)): (g.distinct_lines, g.revenue) for g in groups.collect()}
    assert held == {
        (("x", 1), ("x.again", 1)): (299, 299 * 30000.0),
        (("x", 1), ("x.again", 1), ("y", 1)): (1, 30000.0),
    }
