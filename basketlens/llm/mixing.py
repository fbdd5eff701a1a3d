"""Mix sources to target weights by weighted fair queueing, in DataFrame operations only.

Each source is a queue of shuffled documents. A document's virtual finish time is
the source's cumulative size up to it, divided by the source's target, so every
source reaches its target at about time 1. Sorting all documents by that time and
truncating at the total budget gives the mix, well interleaved from start to end.
A source whose target exceeds its size queues its documents again, as later copies.

Cumulative sizes come from two levels: sums of small random lanes of each source,
then a running sum within each lane. No source, however large, is one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.storage import stored

#: Weights by the position of a source in code point order (null last), repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all sizes, and how often a document may occur in it.
BUDGET_SHARE = 1.5
MAX_COPIES = 2
SEED = 17
LANE_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


@dataclass
class Schedule:
    """Where each lane of each source starts, and the virtual time at which the budget is used up."""

    lanes: DataFrame
    lane_count: int
    max_copies: int
    cutoff: float


def source_targets(sizes: DataFrame, weights: tuple, budget_share: float, max_copies: int) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Targets are proportional to the weights and add up to the budget. A target
    above ``max_copies`` times its source's size stops there, and the excess goes
    to the other sources by weight. In order of that ceiling per unit of weight,
    the common rate is the highest that any source finds when all before it stop.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ceiling = F.col("source_size") * max_copies
    every = Window.partitionBy()
    order = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * budget_share - F.coalesce(F.sum(ceiling).over(earlier), F.lit(0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")).cast("double"))
        .withColumn("rate", left / F.sum("weight").over(onward))
        .withColumn("rate", F.max("rate").over(every))
        .withColumn("target", F.least(ceiling.cast("double"), F.col("rate") * F.col("weight")))
        .drop("rate", "weight")
    )


def _queued(docs: DataFrame, size: Column, text_hash: Column, lane_count: int) -> DataFrame:
    """Each row of ``docs`` as a struct, with its source, size, place in the shuffled order and lane."""
    place = F.xxhash64(F.lit(SEED), "doc_id", text_hash)
    return docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"),
        size.alias("size"),
        place.alias("place"),
        F.pmod(place, F.lit(lane_count)).alias("lane"),
    )


def _timed(queued: DataFrame, lanes: DataFrame) -> DataFrame:
    """Add the source's figures and ``served``, its cumulative size up to each document."""
    within = Window.partitionBy("queue", "lane").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return queued.join(lanes, ["queue", "lane"]).withColumn("served", F.col("before") + F.sum("size").over(within))


def _finish_times(max_copies: int) -> Column:
    """Virtual finish time of each copy of a document; empty for documents without words."""
    times = [(F.col("served") + k * F.col("source_size")) / F.col("target") for k in range(max_copies)]
    return F.when((F.col("size") > 0) & (F.col("target") > 0), F.array(*times)).otherwise(F.array().cast("array<double>"))


def schedule(
    docs: DataFrame,
    weights: tuple = WEIGHTS,
    budget_share: float = BUDGET_SHARE,
    max_copies: int = MAX_COPIES,
) -> tuple[Schedule, DataFrame]:
    """Plan the mix of ``docs`` (``doc_id``, ``text``, ``source``).

    Also returns the queued documents without their texts, for reports.
    """
    slim = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    slim = stored(slim, "mix-sizes")
    rows = slim.count()
    lane_count = max(1, math.ceil(rows / LANE_ROWS))
    queued = _queued(slim, F.col("size"), F.col("text_hash"), lane_count)

    sizes = queued.groupBy("queue", F.col("row.source").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, budget_share, max_copies)
    earlier = Window.partitionBy("queue").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = queued.groupBy("queue", "lane").agg(F.sum("size").alias("lane_size"))
    lanes = lanes.withColumn("before", F.coalesce(F.sum("lane_size").over(earlier), F.lit(0))).drop("lane_size")
    lanes = stored(lanes.join(targets.drop("source"), "queue"), "mix-lanes")

    # The budget runs out within one narrow range of virtual time: find it by sums, then sort only that.
    copies = _timed(queued, lanes).select("size", F.explode(_finish_times(max_copies)).alias("finish"), "queue", "place")
    copies = copies.withColumn("range", F.floor(F.least("finish", F.lit(float(max_copies))) * lane_count))
    budget = (slim.agg(F.sum("size")).first()[0] or 0) * budget_share
    upto = F.sum("size").over(Window.orderBy("range"))
    sums = copies.groupBy("range").agg(F.sum("size").alias("size")).withColumn("upto", upto)
    last = sums.where(F.col("upto") >= budget * (1 - 1e-12)).orderBy("range").first()
    cutoff = math.inf
    if last:
        running = F.sum("size").over(Window.orderBy("finish", "queue", "place")) + (last["upto"] - last["size"])
        inside = copies.where(F.col("range") == last["range"]).withColumn("upto", running)
        fits = inside.where(F.col("upto") <= budget).agg(F.max("finish")).first()[0]
        cutoff = fits if fits is not None else last["range"] / lane_count
    return Schedule(lanes, lane_count, max_copies, cutoff), queued


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, some of them repeated, in order of virtual finish time.

    Options are those of :func:`schedule`. Null sources form one source. Texts
    without words are never taken. Repeated rows are separate documents. The
    order depends only on the rows, so reruns agree. No rows give no rows.
    """
    plan, _ = schedule(docs, **options)
    queued = _queued(docs, word_count(F.col("text")), F.xxhash64("text"), plan.lane_count)
    copies = _timed(queued, plan.lanes).select("row", F.explode(_finish_times(plan.max_copies)).alias("finish"))
    taken = copies.where(F.col("finish") <= plan.cutoff)
    return taken.repartitionByRange("finish").sortWithinPartitions("finish").select("row.*")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    plan, queued = schedule(docs)
    taken = F.size(F.filter(_finish_times(plan.max_copies), lambda t: t <= plan.cutoff)) * F.col("size")
    return _timed(queued, plan.lanes).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken.cast("long").alias("taken")
    )
