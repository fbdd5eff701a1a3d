"""Operators that compare documents with each other or learn from them."""

import os
import random
import re
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from basketlens.llm import mixing, near_duplicates, passages, token_files, toxicity


def grams(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_lose_no_link(spark):
    base = [f"w{i}" for i in range(60)]
    edited = lambda *at: " ".join("zz" if i in at else w for i, w in enumerate(base))
    rows = [(9, edited()), (4, edited()), (5, edited(2)), (6, edited(57)), (7, edited(1, 30, 50)), (1, None), (2, ""), (3, "one two"), (8, "one two"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets, want = {i: grams(t) for i, t in rows if i}, Counter()
    for a in sets:
        for b in sets:
            if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                want[a] += 1
    got = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: n for i, (_, n) in got.items()} == {i: want[i] for i in sets}
    assert {i: c for i, (c, _) in got.items()} == {1: 1, 2: 2, 3: 3, 8: 3, 4: 4, 5: 4, 6: 4, 9: 4, 7: 7}
    assert near_duplicates.drop_near_duplicates(docs).count() == 6  # the row without an id stays


def test_bands_reach_the_recall():
    bands, rows = near_duplicates.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_repeated_passages(spark):
    words = lambda name, n: [f"{name}{i}" for i in range(n)]
    shared = words("p", 60)
    fuzzy = shared[:25] + ["new"] + shared[26:40] + shared[41:]
    rows = [(1, words("a", 90) + shared + words("b", 80)), (2, words("c", 9) + shared), (3, words("d", 40) + fuzzy + words("e", 99)), (4, words("f", 200)), (5, shared[:30])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(6, None), (7, "")], "doc_id long, text string")
    got = sorted((r.doc_id, r.other_id, r.start, r.end, r.same_words) for r in passages.repeated_passages(docs).collect())
    assert got == [(2, 1, 9, 69, 60), (3, 1, 40, 99, 58)]
    left = {r.doc_id: len((r.text or "").split()) for r in passages.cut_repeated_passages(docs).collect()}
    assert left == {1: 230, 2: 9, 3: 139, 4: 200, 5: 30, 6: 0, 7: 0}


def test_edited_passages_are_found(spark):
    # Passages made up for the test, with a fifth of their words changed: every fifth one, or any.
    draw, rows = random.Random(7), []
    for i in range(300):
        passage = [f"p{i}x{j}" for j in range(60)]
        changed = range(i % 5, 60, 5) if i % 2 else draw.sample(range(60), 12)
        edited = ["new" if j in changed else w for j, w in enumerate(passage)]
        for doc_id, middle in ((i, passage), (1000 + i, edited)):
            rows.append((doc_id, " ".join([f"a{doc_id}x{j}" for j in range(40)] + middle + [f"b{doc_id}x{j}" for j in range(40)])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.other_id == r.doc_id - 1000 and r.start >= 40 and r.end <= 100 for r in found)
    assert len(found) >= 0.95 * 300


def test_earlier_parts_hide_no_whole_passage(spark):
    # Made-up words. Earlier documents hold the first 45 of 60 words, or overlapping parts of 40.
    rows, want = [], set()
    for i in range(0, 400, 10):
        passage = [f"p{i}x{j}" for j in range(60)]
        parts = [passage[:45]] if i % 20 else [passage[:40], passage[20:]]
        for k, middle in enumerate([*parts, passage, passage]):
            rows.append((i + k, " ".join([f"a{i + k}x{j}" for j in range(30)] + middle + [f"b{i + k}x{j}" for j in range(30)])))
        want.add((i + len(parts) + 1, i + len(parts), 30, 90, 60))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id, r.start, r.end, r.same_words) for r in found} == want


def test_edited_passages_are_found_though_earlier_documents_hold_their_parts(spark):
    # Made-up words. Each passage of 60 has an edited copy with six other words; two documents hold 32 of its words each.
    draw, rows = random.Random(9), []
    for i in range(0, 1200, 6):
        passage = [f"p{i}x{j}" for j in range(60)]
        changed = draw.sample(range(60), 6)
        edited = ["new" if j in changed else w for j, w in enumerate(passage)]
        order = [passage[:32], passage[28:], passage] if i % 12 else [passage, passage[:32], passage[28:]]
        for k, middle in enumerate([*order, edited]):
            rows.append((i + k, " ".join([f"a{i + k}x{j}" for j in range(30)] + middle + [f"b{i + k}x{j}" for j in range(30)])))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.doc_id for r in found if r.doc_id % 6 == 3 and r.end - r.start >= 50}) >= 0.95 * 200


def test_repeats_within_a_document_and_common_passages_are_cut(spark):
    shared = [f"s{j}" for j in range(70)]
    rows = [(i, [f"a{i}x{j}" for j in range(20)] + shared) for i in range(60)] + [(99, [f"c{j}" for j in range(30)] * 40), (98, [f"t{j}" for j in range(60)] * 2)]
    docs = spark.createDataFrame([(i, " ".join(w), 1, 2) for i, w in rows], "doc_id long, text string, spans int, cut_id int")
    left = {r.doc_id: len(r.text.split()) for r in passages.cut_repeated_passages(docs).collect()}
    assert left[0] == 90 and all(left[i] == 20 for i in range(1, 60))
    assert left[98] == 60 and left[99] == 30


def brute_chain(blocks):
    """The score of the best chain, by trying every block before every other."""
    best = []
    for i, (start, end, other, _) in enumerate(blocks):
        gains = [best[j] - passages.GAP_COST * (start - e + other - f) for j, (_, e, _, f) in enumerate(blocks[:i]) if e <= start and f <= other]
        best.append(end - start + max([0.0, *gains]))
    return max(best)


def test_chains_score_as_by_trying_all(spark):
    draw = random.Random(2)
    for _ in range(200):
        places = sorted({(draw.randrange(90), draw.randrange(90)) for _ in range(draw.randrange(1, 25))})
        blocks = passages.merge_matches(*(np.array(x) for x in zip(*places, strict=True)))
        chains = passages.chain(blocks)
        assert sorted(i for c in chains for i in c) == list(range(len(blocks)))
        rows = blocks[chains[0]].tolist()
        score = sum(r[1] - r[0] for r in rows) - passages.GAP_COST * sum(b[0] - a[1] + b[2] - a[3] for a, b in zip(rows, rows[1:]))
        assert abs(score - brute_chain(blocks.tolist())) < 1e-6


def test_mix_follows_targets(corpus, odd_docs):
    docs = corpus["documents"]
    rows = mixing.mix_report(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_report(docs).collect()))
    size = sum(r["size"] for r in rows)
    longest = max(r["size"] for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * size) <= longest
    assert all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size for r in rows)
    mixed = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert mixed == Counter({r.doc_id: r.taken // r["size"] for r in rows if r.taken})
    assert mixing.mix_report(odd_docs).count() == odd_docs.count()
    assert mixing.mix(odd_docs.limit(0)).count() == 0


def test_toxicity_treats_groups_alike(spark):
    # Made-up labelled sentences: insults are toxic, and one group is named more often beside them.
    rows = [(i, f"some {'women' if i % 4 else 'men'} said that nice{i % 7} thing" + (" you idiot" if i % 4 in (1, 2) else ""), int(i % 4 in (1, 2))) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    tests = spark.createDataFrame([(1, "women met"), (2, "men met"), (3, "what an idiot"), (4, None), (5, "")], "doc_id long, text string")
    score = {r.doc_id: r.s for r in tests.select("doc_id", model.score(tests.text).alias("s")).collect()}
    assert abs(score[1] - score[2]) < 0.1
    assert score[3] > 0.5 > max(score[1], score[2], score[4])
    assert score[4] == score[5]


def test_labelled_texts_are_a_bounded_sample_of_whole_rows(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(7, "text 7"), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i != 3 else None) for i in range(99)] + [(7, 1)], "doc_id long, toxic int")
    every = toxicity.labelled_texts(docs, labels).collect()
    assert sorted(r.doc_id for r in every) == sorted([*(i for i in range(50) if i != 3), 7])
    assert all(r.text == f"text {r.doc_id}" and r.toxic == r.doc_id % 2 for r in every)
    assert len({r.doc_id for r in toxicity.labelled_texts(docs, labels, 10).collect()}) == 10


def test_each_stage_keeps_what_it_should(spark, tmp_path, tokenizers):
    # Made-up documents: clean ones, insults, copies with one other word, and texts that hold a benchmark item.
    text = lambda i, n=60: " ".join(f"w{i}x{j}" for j in range(n))
    item = text("item", 12)
    rows = {i: text(i) for i in range(40)} | {100 + i: f"{text(100 + i, 5)} you idiot {text(200 + i, 5)}" for i in range(30)}
    rows |= {200 + i: text(i) + " end" for i in range(5)} | {300 + i: f"{text(300 + i, 9)} {item} tail" for i in range(5)} | {400: None, 401: ""}
    docs = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in rows.items()]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, int(100 <= i < 130)) for i in rows], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    stages, ids = dict(corpus_pipeline.STAGES), lambda df: {r.doc_id for r in df.collect()}
    left = tables["documents"]
    for name, gone in (("toxicity", range(100, 130)), ("near_duplicates", range(200, 205)), ("decontamination", range(300, 305))):
        kept = stages[name](spark, left, str(tmp_path))
        assert kept.columns == left.columns and ids(left) - ids(kept) == set(gone), name
        left = kept.cache()
    # Two sources of 20 documents each get 150% of all words, by 5 to 2 but no more than twice their own: 2 and 1 times.
    mixed = stages["mixing"](spark, left, str(tmp_path)).cache()
    taken = Counter(r.doc_id for r in mixed.collect())
    assert taken == Counter({i: 1 + (i % 2 == 0) for i in range(40)})
    encode = Tokenizer.from_file(os.path.join(tokenizers, token_files.DEFAULT_TOKENIZER)).encode
    start = 0
    for row in sorted(stages["token_files"](spark, mixed, str(tmp_path)).collect(), key=lambda r: r.start):
        assert (row.start, row.n_tokens) == (start, len(encode(rows[row.doc_id], add_special_tokens=False).ids) + 1)
        start += row.n_tokens
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == taken.total()
