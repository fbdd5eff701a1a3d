"""Merkle manifest of a dataset: one hash that vouches for every row, and a short proof for each.

Rows are the leaves of one tree for each source, in order of id; the roots of these
trees are the leaves of a last tree over all sources.

1. The ids of each source form a bitmap, kept as its non-empty 64-bit words. Tasks build
   the words of the rows they hold, and equal words are merged with a bitwise or.
2. Running totals over the words' bit counts are the bitmap's directory. A row's place
   among its source's leaves is the total before its word plus the bits below its own,
   so the leaves themselves are never sorted.
3. Leaves meet in slot arrays keyed by place, ``RUN ** BLOCK_LEVELS`` slots each, and several
   levels of the tree are reduced there at once. The same is done with what is left until
   each source has one node.
4. From the top down, every slot array then learns the siblings above it, which gives
   each leaf its path to the root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketlens.llm.storage import stored
from basketlens.operators.tiling import exact_tiles

#: Consecutive nodes that are hashed into one.
RUN = 3
#: Levels that one task reduces at once.
BLOCK_LEVELS = 6
BLOCK = RUN**BLOCK_LEVELS

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: The 64-bit word of a bitmap that holds an id, from 0 for the lowest possible id on, and the id's bit in it
#: and those of smaller ids.
WORD = "shiftright(doc_id, 6) + shiftleft(1L, 57)"
BIT = "shiftleft(1L, CAST(doc_id & 63 AS INT))"
LOWER_BITS = "~shiftleft(-1L, CAST(doc_id & 63 AS INT))"

_PATH_DDL = "array<struct<before: string, after: string>>"


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings(path: Column) -> Column:
    """All sibling hashes of a path in one string, from the leaf's level up."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def _height(leaves: Column) -> Column:
    """Levels above the leaves of a tree."""
    powers = F.array(*(F.lit(RUN**i).cast("long") for i in range(39)))
    return F.size(F.filter(powers, lambda p: p < leaves))


def _running(counts: DataFrame) -> DataFrame:
    """Add ``before``: the sum of ``rows`` at smaller values of ``at`` in the same tree.

    65,536 values of ``at`` share a window; the totals of these groups are added up in
    the same way, so no window grows with the data.
    """
    upper = F.shiftright("at", 16)
    inside = Window.partitionBy("tree", upper).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("rows").over(inside), F.lit(0)))
    groups = stored(counts.groupBy("tree", upper.alias("at")).agg(F.sum("rows").alias("rows")), "directory")
    if groups.groupBy("tree").count().where("count > 1").isEmpty():
        return counts
    groups = _running(groups).select("tree", F.col("at").alias("upper"), F.col("before").alias("earlier"))
    joined = counts.withColumn("upper", upper).join(groups, ["tree", "upper"])
    return joined.withColumn("before", F.col("before") + F.col("earlier")).drop("upper", "earlier")


def id_bitmaps(rows: DataFrame) -> DataFrame:
    """The ids of each tree as a bitmap with its directory.

    ``rows`` have ``tree`` and a whole-number ``doc_id``. Returns one row for each 64 ids
    of which the tree has any: where they are (``at``), ``bits``, ``rows`` and the number
    of rows ``before`` them in the tree.
    """
    words = rows.groupBy("tree", F.expr(WORD).alias("at")).agg(F.bit_or(F.expr(BIT)).alias("bits"), F.count(F.lit(1)).alias("rows"))
    return _running(stored(words, "bitmaps"))


def with_places(rows: DataFrame) -> DataFrame:
    """Add each row's ``place`` in its tree, from 0 in order of ``doc_id``, and the tree's ``height``.

    Rows that repeat an id are placed by their ``leaf``.
    """
    bitmaps = stored(id_bitmaps(rows), "ranks")
    trees = bitmaps.groupBy("tree").agg(_height(F.sum("rows")).alias("height"))
    repeats = (F.col("rows") > F.bit_count("bits")).alias("repeats")
    bitmaps = bitmaps.join(trees, "tree").select("tree", "at", "bits", "before", "height", repeats)
    ranked = rows.withColumn("at", F.expr(WORD)).join(bitmaps, ["tree", "at"])
    below = F.bit_count(F.col("bits").bitwiseAND(F.expr(LOWER_BITS)))
    ranked = stored(ranked.withColumn("place", F.col("before") + below).drop("bits"), "leaves")
    tied = F.row_number().over(Window.partitionBy("tree", "at").orderBy("doc_id", "leaf")) - 1
    again = ranked.where("repeats").withColumn("place", F.col("before") + tied)
    return ranked.where("NOT repeats").unionByName(again).drop("at", "before", "repeats")


def reduce_slots(slots: list[str], levels: int) -> tuple[list[str], list[list[tuple[str, str]]]]:
    """Hash runs of neighbours ``levels`` times; also returns what lies before and after each node in its run."""
    around = []
    for _ in range(levels):
        runs = [slots[i : i + RUN] for i in range(0, len(slots), RUN)]
        around.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
        slots = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]
    return slots, around


def _slots(table: pa.Table, done: int) -> tuple[pa.Table, list[str], int]:
    """Rows of a slot array in order of place, their hashes, and the levels to reduce."""
    table = table.take(pc.sort_indices(table["place"]))
    return table, table["leaf"].to_pylist(), min(BLOCK_LEVELS, max(0, table["height"][0].as_py() - done))


def _climb(nodes: DataFrame, done: int) -> DataFrame:
    """The nodes ``BLOCK_LEVELS`` levels further up, where ``done`` levels lie below ``nodes``."""

    def climb(table: pa.Table) -> pa.Table:
        table, slots, levels = _slots(table, done)
        first = table.slice(0, 1)
        place = pa.array([first["place"][0].as_py() // BLOCK], pa.int64())
        return pa.table([first["tree"], place, first["height"], pa.array(reduce_slots(slots, levels)[0])],
                        ["tree", "place", "height", "leaf"])

    blocks = nodes.select("tree", "place", "height", "leaf").groupBy("tree", F.expr(f"place div {BLOCK}"))
    return blocks.applyInArrow(climb, "tree string, place long, height int, leaf string")


def _descend(nodes: DataFrame, above: DataFrame, done: int) -> DataFrame:
    """Give ``nodes`` their path to the root, from the paths ``above`` of the nodes that they end in."""
    columns = nodes.columns

    def descend(table: pa.Table, parent: pa.Table) -> pa.Table:
        table, slots, levels = _slots(table, done)
        around = reduce_slots(slots, levels)[1]
        upper = [(level["before"], level["after"]) for level in parent["path"][0].as_py()]
        flat = [level for i in range(len(slots)) for level in (*(a[i // RUN**k] for k, a in enumerate(around)), *upper)]
        steps = pa.StructArray.from_arrays([pa.array([x[i] for x in flat], pa.string()) for i in range(2)], ["before", "after"])
        length = levels + len(upper)
        offsets = pa.array(range(0, length * len(slots) + 1, length) if length else [0] * (len(slots) + 1), pa.int32())
        same = [pa.array([parent[c][0].as_py()] * len(slots), pa.string()) for c in ("subroot", "root")]
        return pa.table([*(table[c] for c in columns), pa.ListArray.from_arrays(offsets, steps), *same],
                        [*columns, "path", "subroot", "root"])

    # The last part of the key is the slot array on one side, and the node that it was reduced to on the other.
    left = nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    found = left.cogroup(above.groupBy("tree", "place"))
    return found.applyInArrow(descend, f"{schema}, path {_PATH_DDL}, subroot string, root string")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the nodes left after every ``BLOCK_LEVELS`` levels, down to one for each tree."""
    highest = leaves.agg(F.max("height")).first()[0] or 0
    nodes = [leaves]
    for done in range(0, max(1, highest), BLOCK_LEVELS):
        nodes.append(stored(_climb(nodes[-1], done), "nodes"))
    return nodes


def _paths(nodes: list[DataFrame], above: DataFrame) -> DataFrame:
    for i in reversed(range(len(nodes) - 1)):
        above = _descend(nodes[i], above, i * BLOCK_LEVELS)
    return above


def merkle_paths(rows: DataFrame) -> DataFrame:
    """Hash trees over ``rows`` (``tree``, ``doc_id``, ``leaf``), and one over the trees' roots in order of ``tree``.

    Returns the rows, other columns included, with the ``path`` that leads from ``leaf``
    to the ``root`` and the root of their own tree, ``subroot``. Column names used on the
    way (``place``, ``height``, ``at``, ``bits``, ``rows``, ``before``, ``repeats``) must be free.
    """
    nodes = _levels(with_places(rows))
    trees = nodes[-1].select("tree", "leaf")
    count = trees.count()
    # As many tiles as trees: a tree's tile is its place among them.
    numbered = exact_tiles(trees, [F.col("tree")], "place", tiles=max(1, count), rows=count)
    tops = numbered.select(
        F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), _height(F.lit(count)).alias("height"),
        "leaf", F.col("tree").alias("of"),
    )
    top = _levels(tops)
    root = top[-1].select("tree", "place", F.expr(f"CAST(array() AS {_PATH_DDL})").alias("path"),
                          F.lit("").alias("subroot"), F.col("leaf").alias("root"))
    above = _paths(top, root).select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "path",
                                     F.col("leaf").alias("subroot"), "root")
    return _paths(nodes, stored(above, "roots")).drop("place", "height")


def manifest(docs: DataFrame, altered: Column | None = None) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path``.

    The leaf covers all of ``LEAF_COLUMNS``. ``altered``, if given, is another version of the
    text; its leaf comes as ``altered_leaf``, to be checked against the manifest. Nulls
    are told apart from empty texts, and a null source comes first. Rows that repeat an id
    are ordered by leaf. Rows without an id are left out, as nothing could ask for
    their proof. Other columns are ignored; an empty table gives no rows.
    """
    fields = [F.col(c) for c in LEAF_COLUMNS]
    leaf = leaf_hash(*fields)
    other = leaf if altered is None else F.when(altered.eqNullSafe(F.col("text")), leaf).otherwise(leaf_hash(*fields[:-1], altered))
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), tree.alias("tree"), leaf.alias("leaf"), other.alias("altered_leaf"))
    return merkle_paths(rows).select("doc_id", "leaf", "altered_leaf", "subroot", "root", "path")


def tamper_report(docs: DataFrame) -> DataFrame:
    """Check the manifest of ``docs`` against a copy in which half of the texts lost their line breaks.

    The ids with an even checksum are altered. ``folded_root`` follows from the altered row and
    its path, and ``verified`` tells whether it is the root; ``proof_sha256`` is a short form of the path.
    """
    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    altered = F.when(even, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    folded = manifest(docs, altered).withColumn("folded_root", fold(F.col("altered_leaf"), F.col("path")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
