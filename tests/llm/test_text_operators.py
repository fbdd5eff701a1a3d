"""Each operator on single texts against a plain version, on stored and on odd documents."""

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketlens.llm import decontamination, lattice_model, repetition, secret_scan, token_counts, token_files
from basketlens.llm.pieces import load_tokenizer
from basketlens.llm.text import SpanHashes, find_pieces, slices
from basketlens.session import run_folder

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
SPACED = r"[^\x20\x09-\x0D]+"


@pytest.fixture(params=["corpus", "odd"])
def docs(request, corpus, odd_docs):
    return corpus["documents"] if request.param == "corpus" else odd_docs


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def texts(df):
    return {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_repetition_counts(docs):
    def plain(text):
        words, seen, repeated = re.findall(SPACED, text), set(), 0
        for line in text.split("\n"):
            if re.search(SPACED, line):
                repeated += line in seen
                seen.add(line)
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside)

    got = by_id(repetition.repetition_report(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert got == {i: plain(t) for i, t in texts(docs).items()}


@pytest.mark.parametrize("block_bytes", [1 << 20, 2000])
def test_benchmark_matches(spark, docs, corpus, block_bytes):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    odd_items = spark.createDataFrame([(900, "the"), (901, None), (902, "same Words"), (902, "...")], "item_id long, text string")
    items = corpus["benchmark"].union(odd_items)
    windows = defaultdict(set)
    for r in items.collect():
        found = words(r.text)
        size = min(10, len(found))
        for i in range(len(found) - size + 1):
            if size:
                windows[tuple(found[i : i + size])].add(str(r.item_id))

    def plain(text):
        found, hit, matched = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if own := windows.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    matched |= own
        return len(found), len(hit), sorted(matched)

    got = by_id(decontamination.benchmark_matches(docs, items, block_bytes=block_bytes), "n_words", "n_hit", "items")
    assert got == {i: plain(t) for i, t in texts(docs).items()}
    kept = decontamination.decontaminate(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, hit, _) in got.items() if not hit}


def test_secret_spans(spark):
    # All credentials here are made up for the test.
    rows = [
        (1, "café Password: hunter22 and TOKEN = 'x7Kp9QzL2mW4'"), (2, "AKIA" + "Z9" * 9 + " secret=abc"), (3, "0123456789abcdef" * 2),
        (4, None), (5, "db://user:Xq93zPpLw0aa@host"), (6, "token: token: abcdefgh"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(secret_scan.secret_report(docs), "n_assign", "n_access", "n_hex", "spans")
    assert got[1][:3] == (2, 0, 0) and got[1][3] == "assign:5:23,assign:28:49,guess:37:49"
    assert got[2][:3] == (0, 1, 0) and got[3][:3] == (0, 0, 1) and got[6][:3] == (0, 0, 0)
    assert got[4] == (0, 0, 0, "") and got[5][3] == "guess:10:22"
    clean = by_id(secret_scan.redact(docs), "text")
    assert clean[1] == ("café [SECRET] and [SECRET]'",) and clean[5] == ("db://user:[SECRET]@host",)


def test_whole_values_are_found(spark):
    # All credentials here are made up for the test.
    long = "Zq7" * 3 + "".join(chr(33 + i * 37 % 90) for i in range(300)).replace("@", "").replace("/", "")
    rows = {
        'password = "G7@kP2!vX9#qLm4w" end': 'password = "[SECRET]" end', "pwd=G7<kP2,vX9;qLm4w end": "pwd=[SECRET] end",
        "secret: 'it\"s G7 kP2 vX9' end": "secret: '[SECRET]' end", "redis://:G7kP2vX9qLm4w@host": "redis://:[SECRET]@host",
        f"db://{'u' * 80}:{long}@host": f"db://{'u' * 80}:[SECRET]@host", "db://me:G7k@P2vX9qLm4w@host/a@b": "db://me:[SECRET]@host/a@b",
        'password="hunter22!x" end': '[SECRET]" end', 'token=a,password="G7 kP2 vX9 qLm4w" end': 'token=a,password="[SECRET]" end',
        "token=" * 50_000: "[SECRET]",
    }
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert by_id(secret_scan.redact(docs), "text") == {i: (clean,) for i, clean in enumerate(rows.values())}


def test_words_that_the_corpus_uses_are_no_secrets(spark):
    # All credentials here are made up for the test. The copied one is no word, though many documents have it.
    texts = ["Read the documentation first", "More documentation"] + ["credentials: documentation"] + ["pwd: kvozhtrwmqpa"] * 9 + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert secret_scan.corpus_words(docs) == secret_scan.COMMON_WORDS + ["documentation"]
    got = by_id(secret_scan.secret_report(docs), "spans")
    assert {i for i, (spans,) in got.items() if spans} == set(range(3, 12))
    assert secret_scan.corpus_words(docs.limit(0)) == secret_scan.COMMON_WORDS


def test_guess_costs():
    ranks = {w: i for i, w in enumerate(secret_scan.COMMON_WORDS, 1)}
    cost = lambda v: secret_scan.log10_guesses(v, ranks)
    assert cost("") == 0
    assert max(map(cost, ["password1", "qwerty2020", "aaaaaaaaaaaaaaa", "abcabcabcabc", "20240115"])) < 5
    assert cost("x7Kp9QzL2m") >= secret_scan.MIN_LOG10_GUESSES


def test_token_counts(docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    library = load_tokenizer(open(path, encoding="utf-8").read())
    want = {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts(docs).items()}
    assert by_id(token_counts.token_count_report(docs, path), "n_bytes", "n_tokens") == want


def test_token_files_round_trip(spark, docs, tokenizers):
    path, folder, start, want = f"{tokenizers}/word_bpe_49k.json", run_folder(spark, "test"), 0, {}
    library = load_tokenizer(open(path, encoding="utf-8").read())
    for i, text in sorted(texts(docs).items()):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    manifest = token_files.write_token_files(docs, folder, path, length=64)
    assert by_id(token_files.read_token_files(manifest, folder), "start", "n_tokens", "ids_crc32") == want


def test_language_model(docs, tokenizers):
    words = {i: [*re.findall(SPACED, t.translate(LOWER)), None] for i, t in texts(docs).items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in words}
    counts = Counter(w for i, found in words.items() if not held_out[i] for w in found)
    total = sum(counts.values())
    report = lattice_model.language_model_report(docs, f"{tokenizers}/{lattice_model.DEFAULT_VOCABULARY}")
    for r in report.collect():
        found = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(found), sum(counts[w] > 0 for w in found), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in found))
        assert r.score < 0


def test_lattice_sums_all_segmentations():
    scores = {b"a": math.log(0.2), b"b": math.log(0.3), b"ab": math.log(0.1), b"aba": math.log(0.05)}
    table = lattice_model._with_prefixes(scores)
    want = 0.2 * 0.3 * 0.2 + 0.1 * 0.2 + 0.05
    assert lattice_model.word_log_probability(b"aba", table) == pytest.approx(math.log(want))
    assert lattice_model.word_log_probability(b"ac", table) == -math.inf


def test_digest_of_no_items(odd_docs, corpus):
    report = decontamination.contamination_report(odd_docs, corpus["benchmark"].limit(0))
    assert {r.items_sha256 for r in report.collect()} == {hashlib.sha256(b"").hexdigest()}


def test_repetitive_texts_take_memory_in_proportion():
    def peak(words):
        tests = decontamination.TestSuffixes.build(["1"], ["same " * (words // 4)], 10)
        (part,) = slices(pa.array(["same " * words]))
        tracemalloc.start()
        counts, (_, _, start, _, length) = decontamination._shard_matches(part, tests)
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert counts[0] == words and length.max() == words // 4 and len(start) < 2 * words
        return used

    peak(1000)  # the first call also builds tables of its own
    assert peak(16000) < 2.5 * peak(8000)


def test_hashing_the_pieces_of_a_large_batch_takes_little_memory():
    texts = pa.array(["some words, " * 80] * 8000)
    tracemalloc.start()
    for part in slices(texts):
        pieces = find_pieces(part, with_space=False)
        assert len(np.unique(SpanHashes(part.data)(pieces.start, pieces.end))) == 3
    used = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert used < 60 << 20
