from itertools import permutations

from basketlens.llm.filter_audit import filter_interactions


def plain_audit(docs, labels):
    """The same figures by running every order of the filters over the documents one by one."""
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    parts = {}
    for doc_id, text, lang in docs:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and i is not None and doc_id is not None and i < doc_id for i, t, _ in docs),
        }
        parts.setdefault(lang or "", []).append((doc_id, {k for k, v in fails.items() if v}))
    rows, total = [], {}
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                failing = sum(letter in f for _, f in members)
                total[part, letter] = total.get((part, letter), 0) + len(gone)
                rows.append([part, order, step, len(left), len(gone), failing - len(gone), sum(f == {letter} for _, f in members),
                             sum(i in good for i in gone), sum(i in toxic for i in gone)])
    return sorted((*r, total[r[0], r[1][r[2] - 1]]) for r in rows)


def test_equals_running_every_order(spark):
    distinct = " ".join(f"word{i}" for i in range(120))
    # Texts made up for the test, so that the filters overlap in many ways.
    texts = [None, "", distinct, distinct, distinct + " #", distinct + " #", "same " * 150, "same\n" * 150, "LOUD " * 20,
             "LOUD $ " * 80, distinct.upper(), distinct.upper() + "|", "\x0b ", "a b", "é" * 9 + "A", distinct, "x " * 30000]
    docs = [(i, t, (None, "", "en", "de")[i % 4]) for i, t in enumerate(texts)]
    docs += [(3, distinct, "en"), (None, distinct, "en"), (None, None, None)]
    labels = [(i, (1, 0, None)[i % 3], (0, 1)[i % 2]) for i in range(12)] + [(2, 0, 1), (None, 1, 1)]
    got = filter_interactions(
        spark.createDataFrame([(*d, 7, "x") for d in docs], "doc_id long, text string, lang string, part int, good string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert sorted(tuple(r) for r in got.collect()) == plain_audit(docs, labels)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).count() == 0
