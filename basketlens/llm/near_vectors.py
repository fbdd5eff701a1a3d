"""Link embeddings of one label whose cosine is 0.98 or more, through a graph of near neighbours.

1. Equal vectors become one node with a count.
2. Nodes are dealt to cluster shards of bounded size. A node near the border between
   clusters goes to both, so that few links run between shards only. What clusters cannot
   part, such as thousands of near copies, is cut into blocks that all search each other.
3. Each shard links its nodes to near neighbours, pruned to those that lead in different
   directions. A node's lists from all its shards are united.
4. Every node is looked up from a few medoids by greedy search. Once there, the search goes
   on through all nodes in range, each of which is verified in double precision.
5. A sample of nodes is compared with all others to measure how many links were found.

Tasks return counts and a spanning forest of the links, never the pairs themselves.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.storage import stored

COSINE = 0.98
#: Nodes of one shard: clusters are split until they have no more.
SHARD_NODES = 4096
#: Nodes go to every cluster whose border is this near, divided by the root of their dimensions. Vectors of cosine
#: 0.98 are 0.2 apart, spread over all dimensions, so this is twice the usual distance across a border.
BORDER = 0.4
#: Rows that the clusters of one split are fitted to.
CLUSTER_SAMPLE = 4096
#: Near neighbours considered for a node's list, and how much nearer another neighbour must be to replace one.
NEIGHBOURS, PRUNE = 20, 1.2
#: Nodes that a lookup visits before it stops at the best one found.
STEPS = 12
MEDOIDS = 64
AUDIT_NODES, MIN_RECALL = 256, 0.9


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    x = lists.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def find_centres(x: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` clusters at most, by a few rounds of k-means over vectors of length 1."""
    centres = x[np.linspace(0, len(x) - 1, min(count, len(x))).astype(int)]
    for _ in range(4):
        home = (x @ centres.T).argmax(axis=1)
        used, home = np.unique(home, return_inverse=True)
        sums = np.zeros((len(used), x.shape[1]), x.dtype)
        np.add.at(sums, home, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = sums[norms[:, 0] > 0] / norms[norms[:, 0] > 0]
    return centres


def near_clusters(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest cluster, and which clusters lie within BORDER of it (see there)."""
    scores = x @ centres.T
    home = scores.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    near = scores.max(axis=1, keepdims=True) - scores <= BORDER / np.sqrt(x.shape[1]) * apart[home]
    near[np.arange(len(x)), home] = True
    return home, near


def _split(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Deal the members of cells in ``sizes`` (``cell``, ``nodes``) to smaller cells."""
    columns = members.columns
    big = members.join(sizes, "cell")

    def fit(table: pa.Table) -> pa.Table:
        count = min(32, -(-2 * table["nodes"][0].as_py() // SHARD_NODES))
        centres = find_centres(_matrix(table["vector"]), count)
        return pa.table({"cell": table["cell"].slice(0, 1), "nodes": table["nodes"].slice(0, 1), "centres": pa.array([centres.ravel()])})

    sample = big.where(F.pmod(F.xxhash64("node", F.lit(1)), "nodes") < CLUSTER_SAMPLE)
    centres = sample.groupBy("cell").applyInArrow(fit, "cell string, nodes long, centres array<double>")
    # A big cell is dealt out in parts, each with its own copy of the few centres.
    parts = F.ceil(F.col("nodes") / 50_000).cast("int")
    centres = centres.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def deal(table: pa.Table, centres: pa.Table) -> pa.Table:
        if not len(table) or not len(centres):
            return table.select(columns).slice(0, 0)
        x = _matrix(table["vector"])
        home, near = near_clusters(x, np.array(centres["centres"][0].as_py()).reshape(-1, x.shape[1]))
        row, cluster = np.nonzero(near)
        cell = table["cell"][0].as_py()
        dealt = table.take(pa.array(row))
        new = {
            "cell": pa.array([f"{cell}/{c}" for c in cluster.tolist()]),
            "home": pa.array(dealt["home"].to_numpy() & (home[row] == cluster)),
            "within": pa.array(np.full(len(row), table["nodes"][0].as_py()), pa.int64()),
        }
        return pa.table([new.get(c, dealt[c]) for c in columns], columns)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema)
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    return big.groupBy("cell", part).cogroup(centres.groupBy("cell", "part")).applyInArrow(deal, schema)


def _shards(nodes: DataFrame) -> DataFrame:
    """Deal ``nodes`` to cells of SHARD_NODES at most, where clusters can part them, and number blocks in the rest."""
    kind = F.concat_ws(":", F.size("vector"), F.col("label").cast("string"))
    members = nodes.select(kind.alias("cell"), "node", "copies", "vector", F.lit(True).alias("home"), F.lit(None).cast("long").alias("within"))
    while True:
        sizes = stored(members.groupBy("cell").agg(F.count(F.lit(1)).alias("nodes"), F.min("within").alias("within")), "cells")
        # A cell with most of the cell it was split from is too dense to part.
        divisible = F.col("within").isNull() | (F.col("nodes") < 0.7 * F.col("within"))
        big = sizes.where((F.col("nodes") > SHARD_NODES) & divisible).select("cell", "nodes")
        if big.isEmpty():
            blocks = F.ceil(F.col("nodes") / SHARD_NODES).cast("int").alias("blocks")
            members = members.join(sizes.select("cell", blocks), "cell")
            return members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).drop("within")
        rest = members.join(big, "cell", "left_anti")
        members = stored(rest.unionByName(_split(members, big)), "members")


def neighbour_lists(x: np.ndarray) -> list[np.ndarray]:
    """For each vector the near neighbours that no nearer one stands in for."""
    count = min(NEIGHBOURS, len(x) - 1)
    if count < 1:
        return [np.zeros(0, np.int64)] * len(x)
    x, lists = x.astype(np.float32), []
    for low in range(0, len(x), 256):
        own = x[low : low + 256]
        scores = own @ x.T
        scores[np.arange(len(own)), np.arange(low, low + len(own))] = -2
        near = np.argpartition(-scores, count - 1, axis=1)[:, :count]
        score = np.take_along_axis(scores, near, axis=1)
        order = np.argsort(-score, axis=1)
        near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
        between = 1 - np.matmul(x[near], x[near].transpose(0, 2, 1))
        keep = np.ones(near.shape, bool)
        for i in range(count):
            # Squared distances of vectors of length 1 are proportional to 1 - cosine.
            closer = keep[:, i, None] & (PRUNE**2 * between[:, i] < 1 - score)
            keep[:, i + 1 :] &= ~closer[:, i + 1 :]
        lists += [n[k] for n, k in zip(near, keep, strict=True)]
    return lists


def _graph(members: DataFrame) -> DataFrame:
    """Neighbour lists (``node``, ``near``) of all shards, united by node."""

    def build(table: pa.Table) -> pa.Table:
        ids = table["node"].to_numpy()
        lists = neighbour_lists(_matrix(table["vector"]))
        offsets = np.cumsum([0, *map(len, lists)])
        return pa.table({"node": ids, "near": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[np.concatenate(lists)]))})

    built = members.select("cell", "block", "node", "vector").groupBy("cell", "block").applyInArrow(build, "node long, near array<long>")
    return built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))


def search_range(x: np.ndarray, starts: np.ndarray, degrees: np.ndarray, near: np.ndarray, queries: np.ndarray, cosine: float) -> Iterator[np.ndarray]:
    """Nodes within ``cosine`` of each query, as a boolean matrix for every 256 queries.

    Node i leads to ``near[starts[i]:starts[i] + degrees[i]]``. The search starts at
    medoids, goes on from the best node not yet visited, and then from all nodes in range.
    """
    x, queries, unseen = x.astype(np.float32), queries.astype(np.float32), np.float32(-3)
    medoids = np.unique((find_centres(x, MEDOIDS) @ x.T).argmax(axis=1))
    for low in range(0, len(queries), 256):
        own = queries[low : low + 256]
        score = np.full((len(own), len(x)), unseen)
        score[:, medoids] = own @ x[medoids].T
        waiting = score.copy()

        def visit(rows, nodes, own=own, score=score, waiting=waiting):
            waiting[rows, nodes] = unseen
            size = degrees[nodes]
            ahead = np.repeat(starts[nodes] - np.cumsum(size) + size, size) + np.arange(size.sum())
            rows, nodes = np.repeat(rows, size), near[ahead]
            new = score[rows, nodes] == unseen
            rows, nodes = rows[new], nodes[new]
            if len(size) > len(own):
                # Several nodes of one query lead to the same ones.
                once = np.zeros(score.shape, bool)
                once[rows, nodes] = True
                rows, nodes = np.nonzero(once)
            for i in range(0, len(rows), 1 << 16):
                r, n = rows[i : i + (1 << 16)], nodes[i : i + (1 << 16)]
                score[r, n] = waiting[r, n] = np.einsum("ij,ij->i", own[r], x[n])

        for _ in range(STEPS):
            best = waiting.argmax(axis=1)
            rows = np.flatnonzero(waiting[np.arange(len(own)), best] > unseen)
            visit(rows, best[rows])
        while len((found := np.argwhere(waiting >= cosine - 1e-5))):
            for i in range(0, len(found), 1 << 16):
                visit(found[i : i + (1 << 16), 0], found[i : i + (1 << 16), 1])
        yield score >= cosine - 1e-5


def _links(cosine: float):
    """Links of one shard's queries to its nodes: their number for each row, and a row it is connected to."""

    def links(table: pa.Table) -> pa.Table:
        ids, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        x, member = _matrix(table["vector"]), table["member"].to_numpy()
        nodes, queries = np.flatnonzero(member), np.flatnonzero(table["query"].to_numpy())
        others, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(nodes) and len(queries):
            nodes = nodes[np.argsort(ids[nodes])]
            lists = table["near"].combine_chunks().take(pa.array(nodes))
            here = np.repeat(np.arange(len(nodes)), lists.value_lengths().fill_null(0).to_numpy())
            there = np.minimum(np.searchsorted(ids[nodes], ends := lists.flatten().to_numpy()), len(nodes) - 1)
            inside = ids[nodes][there] == ends
            # Neighbours lead to each other, whichever of them listed the other.
            edges = np.stack([here[inside], there[inside]])
            edges = np.unique(np.concatenate([edges, edges[::-1]], axis=1), axis=1)
            degrees = np.bincount(edges[0], minlength=len(nodes))
            found = search_range(x[nodes], np.cumsum(degrees) - degrees, degrees, edges[1], x[queries], cosine)
            for block, near in enumerate(found):
                for i in np.flatnonzero(near.any(axis=1)).tolist():
                    query = queries[256 * block + i]
                    linked = nodes[near[i]]
                    linked = linked[(x[linked] @ x[query] >= cosine) & (linked != query) & (ids[linked] != ids[query])]
                    if len(linked):
                        others[query] = copies[linked].sum()
                        joined = np.unique(np.append(root[linked], root[query]))
                        if len(joined) > 1:
                            root[np.isin(root, joined)] = joined[0]
        told = np.flatnonzero((others > 0) | (root != np.arange(len(ids))))
        return pa.table({"node": ids[told], "root": ids[root[told]], "others": others[told]})

    return links


def _usable(vector: Column) -> Column:
    """Vectors that have a direction: not null, not zero, and finite throughout."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _keyed(vectors: DataFrame) -> DataFrame:
    """Rows with an id, and a 128-bit key of label and vector where they can have links."""
    can_link = F.col("label").isNotNull() & _usable(F.col("embedding"))
    key = lambda *c: F.when(can_link, F.xxhash64(*c))
    return vectors.where("vec_id IS NOT NULL").select(
        "vec_id", "label", "embedding", key("label", "embedding").alias("node"), key(F.lit(1), "embedding", "label").alias("check")
    )


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``label``, ``embedding``): its links and component.

    ``n_links`` counts the other vectors of the label whose cosine is at least ``cosine``,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row with it.
    Vectors without a label or direction (null, zero, or with a null or non-finite value)
    and those of another length link with nothing. Rows that repeat an id count as further
    vectors; rows without one are left out. Other columns are ignored. Warns if a sample
    shows that fewer than MIN_RECALL of the links were found.
    """
    rows = _keyed(vectors)
    nodes = rows.where("node IS NOT NULL").groupBy("node", "check").agg(
        F.min("vec_id").alias("low"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("vector")
    )
    nodes = stored(nodes, "vectors")
    members = _shards(nodes)
    graph = _graph(members)
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = members.join(graph, "node")
    # Each block of nodes meets each block of queries; nearly all cells have a single block.
    alone = placed.where("blocks = 1").withColumns({"other": F.lit(0), "member": F.lit(True), "query": F.col("home")})
    dense = placed.where("blocks > 1").withColumn("other", F.explode(every))
    held = dense.withColumns({"member": F.lit(True), "query": F.col("home") & (F.col("block") == F.col("other"))})
    asking = dense.where("home AND block <> other").withColumns({"member": F.lit(False), "query": F.lit(True)})
    asking = asking.withColumns({"block": F.col("other"), "other": F.col("block")})
    tasks = alone.unionByName(held).unionByName(asking).select("cell", "block", "other", "node", "copies", "vector", "near", "member", "query")
    found = tasks.groupBy("cell", "block", "other").applyInArrow(_links(cosine), "node long, root long, others long")
    found = stored(found, "links")

    group = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b"))).toDF("node", "group")
    linked = nodes.select("node", "check", "low", "copies").join(group, "node", "left").withColumn("group", F.coalesce("group", "node"))
    lowest = linked.groupBy("group").agg(F.min("low").alias("component_id"))
    others = found.groupBy("node").agg(F.sum("others").alias("others"))
    linked = linked.join(lowest, "group").join(others, "node", "left")
    links = (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked = stored(linked.select("node", "check", "component_id", links), "components")
    recall = measured_recall(nodes, linked, cosine)
    if recall < MIN_RECALL:
        warnings.warn(f"found {recall:.0%} of the links of a sample", stacklevel=2)
    component = F.coalesce("component_id", "vec_id")
    return rows.join(linked, ["node", "check"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def measured_recall(nodes: DataFrame, linked: DataFrame, cosine: float = COSINE) -> float:
    """Share of the links of AUDIT_NODES linked nodes that were found, by comparing these with all nodes."""
    sample = linked.where("n_links > 0").orderBy(F.xxhash64("node", F.lit(2))).limit(AUDIT_NODES // 2)
    sample = sample.unionByName(linked.orderBy(F.xxhash64("node", F.lit(3))).limit(AUDIT_NODES // 2)).distinct()
    asked = nodes.join(F.broadcast(sample), ["node", "check"]).select("label", "vector", "n_links").toArrow()
    groups = {}
    for i, (label, vector) in enumerate(zip(asked["label"].to_pylist(), asked["vector"].to_pylist(), strict=True)):
        groups.setdefault((label, len(vector)), []).append(i)
    queries = {k: (np.array(rows), _matrix(asked["vector"].take(pa.array(rows)))) for k, rows in groups.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(asked_links), np.int64)
        for batch in batches:
            table = pa.table(batch)
            labels = np.array(table["label"].to_pylist(), object)
            lengths = table["vector"].combine_chunks().value_lengths().to_numpy()
            for (label, length), (rows, x) in queries.items():
                same = pa.array(np.flatnonzero((labels == label) & (lengths == length)))
                if len(same):
                    near = x @ _matrix(table["vector"].take(same)).T >= cosine
                    total[rows] += near @ table["copies"].take(same).to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "links"])

    asked_links = asked["n_links"].to_numpy()
    counted = nodes.select("label", "vector", "copies").mapInArrow(count, "i long, links long").groupBy("i").agg(F.sum("links"))
    true = np.array([n - 1 for _, n in sorted(counted.collect())], np.int64)
    return float(np.minimum(asked_links, true).sum() / true.sum()) if len(true) and true.sum() else 1.0
