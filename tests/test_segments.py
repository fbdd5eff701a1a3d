from collections import Counter

from basketlens.functions.segments import SEGMENT_LABELS, segment_label, segment_label_python

# How many of the 125 score triples end up with each label under the ordered rules.
EXPECTED = {
    "Champions": 8,
    "Loyal Customers": 19,
    "New Customers": 20,
    "Potential Loyalist": 4,
    "At Risk": 8,
    "Cant Lose Them": 22,
    "Hibernating": 8,
    "Lost": 3,
    "Others": 33,
}


def test_all_triples_in_spark_and_python(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r long, f long, m long")
    got = {(r["r"], r["f"], r["m"]): r["s"] for r in df.select("*", segment_label("r", "f", "m").alias("s")).collect()}
    assert Counter(got.values()) == EXPECTED
    assert all(got[t] == segment_label_python(*t) for t in triples)
    assert got[(1, 1, 1)] == "Hibernating"
    assert {t for t, s in got.items() if s == "Lost"} == {(1, 1, 3), (1, 1, 4), (1, 1, 5)}
    assert set(got.values()) <= set(SEGMENT_LABELS)
