"""Equal-count tiles over a whole table without a single-partition window.

``ntile`` over an unpartitioned window moves every row into one task. Here
rows are range-partitioned on the sort key instead, numbered inside each
partition, and the partition sizes turn local numbers into global positions:

1. ``repartitionByRange`` on the full sort order (key, then a unique
   tie-break), so even a value shared by a third of all rows is split
   across partitions; sort within each partition.
2. ``monotonically_increasing_id`` after the sort holds the partition index
   in its upper bits and the row's place in the partition in its lower 33.
   The result is written with a reliable ``checkpoint`` so every later read
   sees the same layout, even after an executor is lost.
3. One small aggregate counts rows per partition (at most one row per
   partition); running sums of those counts are the partition offsets.
4. The tile follows from the global position i, the row count n and the
   tile count k: with q = n div k and r = n mod k, the first r tiles hold
   q + 1 rows and the rest q.

Tiling within groups (for example one tiling per month) sorts by the group
first; the counts are then kept per (partition, group), still a table bounded
by the partition count plus the group count.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.session import shared_folder

_POS = "__tile_pos"
_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def tile_of_position(pos: Column, n: int, tiles: int) -> Column:
    """1-based tile of the 0-based position ``pos`` among ``n`` rows split into ``tiles``."""
    q, r = divmod(n, tiles)
    big = r * (q + 1)
    first = F.floor(pos / F.lit(q + 1)) + F.lit(1)
    if q == 0:
        return first.cast("long")
    rest = F.lit(r) + F.floor((pos - F.lit(big)) / F.lit(q)) + F.lit(1)
    return F.when(pos < F.lit(big), first).otherwise(rest).cast("long")


# Rows per range partition when the caller does not choose: customer-level
# rows are narrow, so a million of them sort comfortably in one task.
ROWS_PER_PARTITION = 1_000_000


def partitions_for(rows: int) -> int:
    """Range partitions for sorting ``rows`` rows: about a million rows each, at least one."""
    return max(1, math.ceil(rows / ROWS_PER_PARTITION))


def _partitions(df: DataFrame, partitions: int | None) -> int:
    """Range partitions for the sort: the caller's choice, else sized by the row count.

    Counting reads ``df`` once more, so callers pass a materialized frame.
    """
    if partitions:
        return partitions
    return partitions_for(df.count())


def exact_tiles(
    df: DataFrame,
    order: list[Column],
    out: str,
    tiles: int = 5,
    partitions: int | None = None,
    by: tuple[str, ...] = (),
    rows: int | None = None,
) -> DataFrame:
    """``df`` with column ``out`` = the equal-count tile (1..tiles) of each row in ``order``.

    With ``by``, rows are tiled separately within each group of those columns.
    ``order`` must be a total order within a group (end it with a unique key)
    for the result to be deterministic. The returned frame is checkpointed and
    may be reused. ``rows``, when the caller knows the row count, saves a
    counting pass.
    """
    shared_folder(df.sparkSession)
    keys = [F.col(b).asc_nulls_last() for b in by] + list(order)
    n_parts = partitions or (partitions_for(rows) if rows is not None else _partitions(df, None))
    sorted_rows = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_POS, F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # The checkpoint write reads the persisted rows instead of sorting again.
    staged = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    part = F.shiftright(F.col(_POS), _LOCAL_BITS)
    local = F.col(_POS).bitwiseAND(F.lit(_LOCAL_MASK))
    if not by and n_parts == 1 and rows is not None:
        # A single partition holds every row in order: positions are local.
        if rows == 0:
            return staged.withColumn(out, F.lit(None).cast("long")).drop(_POS)
        return staged.withColumn(out, tile_of_position(local, rows, tiles)).drop(_POS)
    # One row per (partition, group) present. Rows are sorted by group first,
    # so each partition holds a contiguous run of groups: at most
    # partitions + groups rows, whatever the data size.
    sizes = staged.groupBy(part.alias("p"), *by).count().collect()
    if not by:
        per_part = {int(r["p"]): int(r["count"]) for r in sizes}
        offsets, n = [], 0
        for p in range(max(per_part) + 1 if per_part else 0):
            offsets.append(n)
            n += per_part.get(p, 0)
        if n == 0:
            return staged.withColumn(out, F.lit(None).cast("long")).drop(_POS)
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets]), (part + F.lit(1)).cast("int"))
        return staged.withColumn(out, tile_of_position(offset + local, n, tiles)).drop(_POS)

    def group_key(row):
        return tuple((row[b] is None, row[b]) for b in by)

    rows = sorted(sizes, key=lambda r: (int(r["p"]), group_key(r)))
    total, seen_before, in_part, lookup = {}, {}, {}, []
    for r in rows:
        g = group_key(r)
        total[g] = total.get(g, 0) + int(r["count"])
    for r in rows:
        p, g, c = int(r["p"]), group_key(r), int(r["count"])
        before_parts = seen_before.get(g, 0)
        before_here = in_part.get(p, 0)
        lookup.append((p, *[r[b] for b in by], before_parts - before_here, total[g]))
        seen_before[g] = before_parts + c
        in_part[p] = before_here + c
    schema = ", ".join(["p long"] + [f"`{b}` {df.schema[b].dataType.simpleString()}" for b in by] + ["off long", "n long"])
    table = df.sparkSession.createDataFrame(lookup, schema)
    cond = [part == table["p"]] + [staged[b].eqNullSafe(table[b]) for b in by]
    # The lookup table has at most partitions + groups rows.
    joined = staged.join(F.broadcast(table), cond, "inner")
    pos = local + F.col("off")
    q = F.floor(F.col("n") / F.lit(tiles))
    r = F.col("n") - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    first = F.floor(pos / (q + F.lit(1))) + F.lit(1)
    rest = r + F.floor(F.try_divide(pos - big, q)) + F.lit(1)
    tile = F.when(pos < big, first).otherwise(rest).cast("long")
    return joined.select(*[staged[c] for c in staged.columns if c != _POS], tile.alias(out))


def approx_tiles(df: DataFrame, keys: dict[str, Column], tiles: int = 5, accuracy: int = 10000) -> DataFrame:
    """Tiles from approximate cut values, for very large tables.

    ``keys`` maps an output column to a sort key whose ascending order (NULLs
    last) is tile order. Rows with equal keys get equal tiles. Cut values come
    from one ``percentile_approx`` pass; a second pass counts the rows below
    and at each cut exactly, which decides on which side of a tile boundary
    a tied block of rows falls. Positions are off by at most about
    n / accuracy rows.
    """
    inf = float("inf")
    filled = {name: F.coalesce(key.cast("double"), F.lit(inf)) for name, key in keys.items()}
    probs = [j / tiles for j in range(1, tiles)]
    cuts_row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(k, probs, accuracy).alias(name) for name, k in filled.items()],
    ).first()
    n = int(cuts_row["n"])
    if n == 0:
        return df.select("*", *[F.lit(None).cast("long").alias(name) for name in keys])
    q, r = divmod(n, tiles)
    ends = [j * q + min(j, r) for j in range(1, tiles)]
    counts = df.agg(
        *[
            F.count_if(filled[name] < F.lit(c)).alias(f"{name}_{j}")
            for name in keys
            for j, c in enumerate(cuts_row[name])
        ]
    ).first()
    scores = []
    for name, key in filled.items():
        score = F.lit(1)
        for j, c in enumerate(cuts_row[name]):
            # A block of rows equal to the cut that starts at or after the end
            # of tile j + 1 belongs above the cut.
            up = counts[f"{name}_{j}"] >= ends[j]
            above = (key > F.lit(c)) | (key == F.lit(c)) if up else key > F.lit(c)
            score = score + F.when(above, 1).otherwise(0)
        scores.append(score.cast("long").alias(name))
    return df.select("*", *scores)
