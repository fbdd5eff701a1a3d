"""Delivered workbooks that repeat the lines of another workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.money import money_units, units_to_money
from basketlens.operators.cleaning import line_total, typed_lines, valid_line
from basketlens.schemas import WORKBOOK_COLUMNS
from basketlens.session import stored


def repeated_lines(raw: DataFrame) -> DataFrame:
    """The lines that several files have, grouped by which files have them how often.

    ``held_by`` lists the files with their ``times``; ``revenue``, in ten-thousandths, counts each of the
    ``distinct_lines`` once. Lines are dealt out once, and those of a single file end there.
    """
    # A digest of the line as JSON tells NULL from '' and never confuses neighbouring columns.
    line = F.unhex(F.md5(F.to_json(F.struct(*WORKBOOK_COLUMNS), {"ignoreNullFields": "false"})))
    revenue = F.when(valid_line(), money_units(line_total())).otherwise(F.lit(0.0))
    lines = typed_lines(raw, amounts_only=True).select("source_file", line.alias("line"), revenue.alias("revenue"))
    # Dealt by line alone, so that neither of the two groupings by line deals them out again.
    counted = lines.repartition("line").groupBy("line", "source_file")
    counted = counted.agg(F.count(F.lit(1)).alias("times"), F.first("revenue").alias("revenue"))
    held_by = F.sort_array(F.collect_list(F.struct("source_file", "times")))
    held = counted.groupBy("line").agg(held_by.alias("held_by"), F.first("revenue").alias("revenue"))
    groups = held.where(F.size("held_by") > 1).groupBy("held_by")
    return groups.agg(F.count(F.lit(1)).alias("distinct_lines"), F.sum("revenue").alias("revenue"))


def repeated_workbooks(raw: DataFrame, min_containment: float = 0.5) -> DataFrame:
    """Ordered pairs of files where the second holds at least ``min_containment`` of the first one's lines.

    Lines are the same if all eight workbook columns are, NULL equalling NULL;
    their order is ignored and repeats count as often as both files have them.
    ``shared_revenue`` is that of the shared lines that cleaning keeps: what
    loading both files counts twice.

    A workbook delivered twice leaves a few groups of lines to compare (see
    :func:`repeated_lines`), not all its lines.

    The first file's commonest lines are set aside as long as they alone are too
    few. Such a pair must share one of the lines left, so only these look for
    partners, and a line that most files have brings none together.
    """
    groups = stored(repeated_lines(raw).withColumn("group", F.monotonically_increasing_id()), "repeated-lines")

    sizes = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
    members = groups.select("group", "distinct_lines", "revenue", F.size("held_by").alias("files"), F.inline("held_by"))
    found_twice = members.join(sizes, "source_file")
    commonest_first = Window.partitionBy("source_file").orderBy(F.desc("files"), "group")
    up_to = F.sum(F.col("times") * F.col("distinct_lines")).over(
        commonest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    seeking = found_twice.withColumn("upto", up_to).where(F.col("upto") >= F.lit(min_containment) * F.col("lines"))
    theirs = members.select(F.col("source_file").alias("other_file"), "group", F.col("times").alias("other_times"))
    pairs = seeking.select("source_file", "group").join(theirs, "group").where("source_file <> other_file")
    pairs = pairs.select("source_file", "other_file").distinct()

    both = F.least("times", "other_times")
    shared = (
        pairs.join(found_twice, "source_file")
        .join(theirs, ["other_file", "group"])
        .groupBy("source_file", "other_file")
        .agg(
            F.first("lines").alias("lines"),
            F.sum(both * F.col("distinct_lines")).alias("shared_lines"),
            units_to_money(F.sum(both * F.col("revenue"))).alias("shared_revenue"),
        )
    )
    containment = F.col("shared_lines") / F.col("lines")
    return shared.where(containment >= F.lit(min_containment)).select(
        "source_file", "other_file", "lines", "shared_lines", containment.alias("containment"), "shared_revenue"
    )
