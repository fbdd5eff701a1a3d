"""Find credentials in whole texts: fixed patterns, and context values that are hard to guess.

Three patterns always count: assignments such as ``password = ...``, access key
ids and long hexadecimal strings. Beyond them, any value in a credential context
(more names, connection URLs, bearer headers) is scored by what it would cost to
guess: the cheapest way to cut it into dictionary words, dates, repeats, keyboard
walks and brute-force characters. Values beyond ``min_log10_guesses`` are secrets;
placeholders such as ``password1`` or ``qwerty2020`` are not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.storage import stored
from basketlens.llm.text import Slice, byte_set, find_words, slices

MIN_LOG10_GUESSES = 10.0
#: Words of the corpus that the dictionary holds.
DICTIONARY_WORDS = 20_000
KINDS = ("assign", "access", "hex", "guess")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)["']?\x20*[:=]\x20*"""
    r"""|(?P<header>authorization:\x20*(?:bearer|basic)\x20+)|(?P<url>[a-z]://[^\s:/@]*:)(?=[^\s/]+@)""",
    re.ASCII | re.IGNORECASE,
)
_CONTEXT_JAVA = "(?i)" + CONTEXT.pattern.replace("?P<", "?<")
#: A value ends at its own closing quote, else at white space; in a URL at the last @ before the path.
QUOTED = re.compile(r"""(["'])((?:(?!\1)[^\\]|\\.)*+)\1""", re.DOTALL)
UNQUOTED = re.compile(r"""["']?(\S+)""")
OTHERS = {"header": re.compile(r"""([^\s"']+)"""), "url": re.compile(r"([^\s/]+)(?=@)")}
_HEX = byte_set((0x30, 0x39), (0x61, 0x66))

#: Words that guessing tools try first, most common first.
COMMON_WORDS = """
password qwerty admin welcome letmein monkey dragon football baseball master login abc iloveyou sunshine princess
shadow superman michael jordan michelle jennifer hunter ranger buster soccer hockey killer george charlie andrew
daniel thomas robert joshua jessica pepper cookie summer winter spring autumn january february march april june july
august september october november december monday tuesday wednesday thursday friday saturday sunday hello secret
freedom whatever trustno computer internet server access root test guest user default changeme example sample demo
temp null none true false key token api pass passwd love god money london paris berlin england france germany company
office home house family friend flower orange banana apple cherry silver golden purple yellow black white green blue
red star tiger eagle lion wolf bear batman matrix starwars mustang ferrari porsche corvette harley the and you your my
""".split()

_DATE = re.compile(
    r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?"
    r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:(?:19|20)\d\d|\d\d)"
)
_KEYS = {
    key: (column + shift, row)
    for row, (shift, keys) in enumerate([(0, "1234567890-="), (0.5, "qwertyuiop[]"), (0.75, "asdfghjkl;'"), (1.25, "zxcvbnm,./")])
    for column, key in enumerate(keys)
}


def _steps(a: str, b: str) -> bool:
    """Whether two keys touch, or two characters follow each other in the alphabet or in counting."""
    if a in _KEYS and b in _KEYS and a != b:
        (x, row), (u, other) = _KEYS[a], _KEYS[b]
        if abs(row - other) <= 1 and abs(x - u) <= 1:
            return True
    return a.isalnum() and b.isalnum() and abs(ord(a) - ord(b)) == 1


def log10_guesses(value: str, ranks: dict[str, int]) -> float:
    """Lowest cost, in powers of ten, of any segmentation of ``value``.

    A word costs its rank in ``ranks``, a date about a century of days, a repeat
    its unit times the count, a keyboard walk its start and turns, and any other
    character ten guesses. Each further segment doubles the guesses. 0 for an
    empty value. Time grows in proportion to the length.
    """
    size, low = len(value), value.lower()
    longest = max(map(len, ranks), default=0)
    walks, repeats = [1] * size, {unit: [0] * (size + 1) for unit in range(1, 9)}
    for i in range(size - 2, -1, -1):
        if _steps(low[i], low[i + 1]):
            walks[i] = walks[i + 1] + 1
        for unit, runs in repeats.items():
            if i + unit < size and value[i] == value[i + unit]:
                runs[i] = runs[i + 1] + 1
    best = [0.0] + [math.inf] * size

    def reach(end: int, cost: float) -> None:
        if cost < best[end]:
            best[end] = cost

    for i in range(size):
        base = best[i] + (0.3 if i else 0.0)
        reach(i + 1, best[i] + 1.0)
        for end in range(i + 2, min(size, i + longest) + 1):
            if rank := ranks.get(low[i:end]):
                reach(end, base + math.log10(rank) + 0.3 * (value[i:end] != low[i:end]))
        if value[i].isdigit() and (date := _DATE.match(value, i)):
            reach(date.end(), base + (2.1 if date.end() - i == 4 else 4.6))
        if walks[i] >= 3:
            reach(i + walks[i], base + 1.7 + math.log10(walks[i]))
        for unit, runs in repeats.items():
            if (times := 1 + runs[i] // unit) >= 2 and unit * times >= 3:
                word = ranks.get(low[i : i + unit])
                reach(i + unit * times, base + min(unit, math.log10(word) if word else unit) + math.log10(times))
    return best[size]


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each value in a credential context."""
    upto = 0
    for m in CONTEXT.finditer(text):
        if m.lastgroup:
            value = OTHERS[m.lastgroup].match(text, m.end())
        elif value := QUOTED.match(text, m.end()):
            yield value.span(2)
            continue
        elif m.end() < upto:
            continue  # the end of the value before, which costs no less to guess
        elif value := UNQUOTED.match(text, m.end()):
            upto = value.end()
        if value:
            yield value.span(1)


def _find(text: str, hex_runs: list[tuple[int, int]], ranks: dict[str, int], least: float, whole: bool) -> list[tuple]:
    found = [("hex", start, end, None) for start, end in hex_runs]
    for m in ASSIGNMENT.finditer(text):
        if m.end(2) - m.start(2) >= 6:
            found.append(("assign", m.start(), m.end(), log10_guesses(m[2], ranks)))
    found += [("access", *m.span(), None) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    cut = {end for kind, _, end, _ in found if kind == "assign"} if whole else set()
    for start, end in _values(text):
        cost = log10_guesses(text[start:end], ranks)
        if cost >= least or (cut and any(start < x < end for x in cut)):
            found.append(("guess", start, end, cost))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(part: Slice, ranks: dict[str, int], least: float, whole: bool) -> Iterator[list[tuple]]:
    runs = find_words(part, _HEX)
    long_run = runs.end - runs.start >= 24
    start, end, doc = runs.start[long_run], runs.end[long_run], runs.doc[long_run]
    first = np.searchsorted(doc, np.arange(part.size + 1))
    for d in range(part.size):
        raw = part.data[part.offsets[d] : part.offsets[d + 1]].tobytes()
        own = slice(first[d], first[d + 1])
        if first[d] == first[d + 1] and not (b":" in raw or b"=" in raw or b"AKIA" in raw):
            yield []
            continue
        places = (x[own] - part.offsets[d] for x in (start, end))
        points = lambda at: len(raw[:at].decode()) if not raw.isascii() else int(at)
        yield _find(raw.decode(), [(points(a), points(b)) for a, b in zip(*places, strict=True)], ranks, least, whole)


def corpus_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The ``count`` words that most documents use, most common first, after those that guessing tools try first.

    Documents with a credential context are left out, so that a leaked value does not
    become a common word through copies of its document. So are words of one document only
    and those of fewer than 3 or more than 24 letters. The result is bounded by ``count``.
    """
    plain = docs.where(~F.col("text").rlike(_CONTEXT_JAVA))
    words = plain.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))).alias("word"))
    used = words.where(F.length("word").between(3, 24)).groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    used = stored(used.where("documents > 1").withColumn("level", F.floor(F.log2("documents"))), "words")
    # Words below the level that completes the dictionary never leave their tasks.
    least, found = 0, 0
    for level in sorted(used.groupBy("level").count().collect(), reverse=True):
        least, found = level["level"], found + level["count"]
        if found >= count:
            break
    ranked = used.where(F.col("level") >= least).orderBy(F.desc("documents"), "word").limit(count)
    return COMMON_WORDS + [r.word for r in ranked.collect()]


def secrets(
    text: Column, words: list[str] = COMMON_WORDS, min_log10_guesses: float = MIN_LOG10_GUESSES, whole: bool = False
) -> Column:
    """Secrets of a whole text in order: ``kind``, ``start`` and ``end`` in code points, ``log10_guesses``.

    ``words`` are the dictionary, most common first. The cost is null for kinds
    that are not scored. A null or empty text has none; spans of different kinds
    may overlap. An assignment pattern can end inside a value; ``whole`` adds the
    whole value then, however easy to guess.
    """
    ranks: dict[str, int] = {}
    for rank, word in enumerate(words, 1):
        ranks.setdefault(word.lower(), rank)
    row = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "log10_guesses": pa.float64()})

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [spans for part in slices(texts) for spans in _scan(part, ranks, min_log10_guesses, whole)]
            yield pa.array([[dict(zip(row.names, s, strict=True)) for s in spans] for spans in found], pa.list_(row))

    return F.arrow_udf(scan, "array<struct<kind: string, start: int, end: int, log10_guesses: double>>")(text)


def redact(docs: DataFrame, mark: str = "[SECRET]", words: list[str] | None = None) -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mark``; overlapping spans become one.

    ``words`` is the dictionary, by default that of :func:`corpus_words`.
    """
    words = corpus_words(docs) if words is None else words
    spans = F.transform(secrets(F.col("text"), words, whole=True), lambda s: F.struct(s["start"], s["end"]))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))
    between = lambda low, high: F.substring("text", low + 1, F.greatest(high - low, F.lit(0)))
    joined = F.aggregate(
        spans,
        start,
        lambda done, s: F.struct(
            F.when(s["start"] < done["upto"], done["text"])
            .otherwise(F.concat(done["text"], between(done["upto"], s["start"]), F.lit(mark)))
            .alias("text"),
            F.greatest(done["upto"], s["end"]).alias("upto"),
        ),
        lambda done: F.concat(done["text"], between(done["upto"], F.length("text"))),
    )
    return docs.withColumn("text", joined)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern, a digest of the pattern spans, and all spans as text.

    Values are scored with the corpus's own common words.
    """
    found = docs.select("doc_id", secrets(F.col("text"), corpus_words(docs)).alias("found"))
    label = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    joined = lambda spans: F.concat_ws(",", F.transform(spans, label))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        count("guess").alias("n_guess"),
    )
