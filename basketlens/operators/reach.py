"""Distinct customers of any range of days, from stored summaries instead of the lines.

A summary is a sketch of the customers of one country, or of all, in a block of
1, 2, 4, 8 ... days. Any range is made up of a few blocks: at most two of each
length. Sketches can be merged, and adding a customer twice changes nothing. So new
lines only add further summaries, late lines included, and nothing stored
is rebuilt or counted twice, even if a load is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Block lengths are 2^0 to 2^16 days, enough for ranges of over a century.
LEVELS = 17
#: Sketches have 2^14 registers: a standard error below 1%.
PRECISION = 14


def _day_number(day: Column) -> Column:
    return F.unix_date(day)


def customer_summaries(tx: DataFrame) -> DataFrame:
    """Sketches of the customers in ``tx``: ``Country, all_countries, level, block, customers``.

    Lines without a date are left out. Those without a customer still show that
    their country and day had lines. A country's lines are first reduced to one
    sketch a day in each task.
    """
    lines = tx.where(F.col("InvoiceDate").isNotNull())
    day = _day_number(F.to_date("InvoiceDate")).alias("day")
    days = lines.groupBy("Country", day).agg(F.hll_sketch_agg("CustomerID", F.lit(PRECISION)).alias("customers"))
    whom = F.array(
        F.struct("Country", F.lit(False).alias("all_countries")),
        F.struct(F.lit(None).cast("string").alias("Country"), F.lit(True).alias("all_countries")),
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    blocks = days.select("day", "customers", F.inline(whom)).withColumn("level", levels)
    return blocks.groupBy(
        "Country", "all_countries", "level", F.expr("shiftright(day, level)").alias("block")
    ).agg(F.hll_union_agg("customers").alias("customers"))


def _blocks(first: Column, last: Column) -> Column:
    """The fewest blocks that make up the days ``first`` to ``last``, as (level, block)."""

    def at_level(level: int) -> list[Column]:
        low = -F.shiftright(-first, level)
        high = F.shiftright(last + 1, level)
        odd = lambda x: x.bitwiseAND(F.lit(1)) == 1
        place = lambda block: F.struct(F.lit(level).alias("level"), block.alias("block"))
        return [F.when((low < high) & odd(low), place(low)), F.when((low < high) & odd(high), place(high - 1))]

    return F.array_compact(F.array(*[block for level in range(LEVELS) for block in at_level(level)]))


def distinct_customers(summaries: DataFrame, questions: DataFrame, by: list[str]) -> DataFrame:
    """Approximate distinct customers for each question: its ``by`` columns and ``approx_customers``.

    ``questions`` has ``first_day``, ``last_day``, ``Country`` and
    ``all_countries`` besides. Rows with equal ``by`` columns are one question, so
    several countries or ranges are asked for by a row each. 0 where no customer bought.
    """
    spans = _blocks(_day_number(F.col("first_day")), _day_number(F.col("last_day")))
    parts = questions.withColumn("part", F.explode_outer(spans)).alias("q")
    same = [F.col(f"q.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("Country", "all_countries")]
    same += [F.col(f"q.part.{c}") == F.col(f"s.{c}") for c in ("level", "block")]
    merged = F.hll_sketch_estimate(F.hll_union_agg("s.customers"))
    found = parts.join(summaries.alias("s"), same, "left").groupBy(*[F.col(f"q.{c}") for c in by])
    return found.agg(F.coalesce(merged, F.lit(0)).cast("long").alias("approx_customers"))


def active_customers_by_day(summaries: DataFrame, days: int = 90) -> DataFrame:
    """Customers who bought in the ``days`` days up to each day with sales, by country and over all.

    Every country in the summaries has a row for each such day.
    """
    countries = summaries.agg(F.collect_set(F.struct("Country", "all_countries"))).scalar()
    last = summaries.where("all_countries AND level = 0").select(F.date_from_unix_date("block").alias("day")).distinct()
    questions = last.select(
        "day", F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"), F.inline(countries)
    )
    return distinct_customers(summaries, questions, ["day", "Country", "all_countries"])
