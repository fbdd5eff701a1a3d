from hashlib import sha256
from zlib import crc32

from basketlens.llm.manifest import manifest, tamper_report


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """Root of a tree, and each leaf's siblings by level as (before, after)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // 3 * 3 : i // 3 * 3 + 3]
            paths[leaf].append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
        nodes, at = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


def plain_report(rows):
    """The whole report, one row at a time, in memory."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf_of(r) for r in sorted(sources[s], key=lambda r: (r[0], leaf_of(r)))]) for s in order}
    root, tops = plain_tree([trees[s][0] for s in order])
    out = []
    for top, s in zip(tops, order, strict=True):
        for path, row in zip(trees[s][1], sorted(sources[s], key=lambda r: (r[0], leaf_of(r))), strict=True):
            text = row[4].replace("\n", "") if row[4] is not None and crc32(str(row[0]).encode()) % 2 == 0 else row[4]
            node = leaf_of((*row[:4], text))
            for before, after in path + top:
                node = h(before, node, after)
            out.append((row[0], leaf_of(row), trees[s][0], root, h(*(x for level in path + top for x in level)), node, node == root))
    return sorted(out)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, place string, path int"


def report_of(spark, rows):
    return sorted(tuple(r) for r in tamper_report(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)).collect())


def test_report_equals_hashing_row_by_row(spark):
    # Sources of 1, 3, 4 and 2,300 rows (several slot arrays), far apart and negative ids, repeated ids and rows.
    rows = [(i * 3, "big", "en", i, f"text {i}\nline") for i in range(2300)]
    rows += [(i, None, None, None, t) for i, t in ((-70, None), (5, ""), (1 << 50, "\n"), (6, "x" * 50000 + "\n"))]
    rows += [(1, "Zoë", "de", 1, "a\nb"), (7, "a", "en", 2, "b"), (7, "a", "en", 2, "a\n"), (7, "a", "en", 2, "b"), (9, "", "en", 2, "b")]
    assert report_of(spark, rows) == plain_report(rows)


def test_one_row_is_its_own_root(spark):
    rows = [(4, None, "en", 3, "a\nb")]
    assert report_of(spark, rows) == plain_report(rows)


def test_empty_tables_and_rows_without_an_id_give_no_rows(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
    assert report_of(spark, [(None, "a", "en", 1, "x")]) == []
