"""Secrets in texts: keys and tokens by their form, passwords by what it takes to guess them.

Patterns find assigned values, access keys and long hexadecimal strings. Values
that stand where a credential belongs, whatever characters they have, are
weighed by the guesses a cracker needs: the cheapest way to cut a value into
words, dates, repeats, keyboard walks and rests that must be tried character by
character. Placeholders such as ``changeme`` are cheap, passwords are not.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from math import inf, log10

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstar.llm.common import documents

KINDS = ("assign", "access", "hex", "password")
# Pattern, the group that is measured, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# A value behind a credential's name, or between user name and host of an address.
CONTEXT = re.compile(
    r"""(?<![a-z])(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth(?:orization)?|bearer|[a-z]+[_-]?(?:key|secret|token|pass(?:word)?))"""
    r"""["']?\s?(?:=>|[:=])\s?(?:bearer\s)?(?:"([^"\s]{6,})"|'([^'\s]{6,})'|([^\s"',;<>]{6,}))|://[^\s:/@]+:([^\s:/@]{6,})@""", re.I | re.A)
# A text without any of these has nothing that the first or last pattern could find.
HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer", "://")

LEAST_GUESSES = 1e8
DICTIONARY_WORDS = 20_000
# Passwords that crackers try first, in about that order.
COMMON_PASSWORDS = ("password", "qwerty", "admin", "welcome", "letmein", "login", "changeme", "secret", "master", "dragon",
                    "monkey", "football", "baseball", "iloveyou", "sunshine", "princess", "shadow", "superman", "test", "guest",
                    "root", "default", "example", "user", "pass", "hello", "trustno", "access", "token", "your")

LOWER = {c: c + 32 for c in range(65, 91)}
LOOKALIKES = LOWER | {ord(a): b for a, b in zip("@4310!5$7", "aaeioisst")}
KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
KEYS = {key: (row, column) for row, keys in enumerate(KEYBOARD) for column, key in enumerate(keys)}
DATES = [(re.compile(f"(?=({pattern}))"), log10(guesses)) for pattern, guesses in (
    (r"(?:19|20)\d\d", 200),
    (r"(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\2(?:0?[1-9]|[12]\d|3[01])", 200 * 365),
    (r"(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|[12]\d|3[01])\2(?:19|20)?\d\d", 200 * 365 * 2))]
REPEAT = re.compile(r"(.{1,16}?)\1+", re.S)
# For each piece a cracker also chooses one of the five kinds, and a rest takes ten guesses a character.
CHOICE, PER_CHARACTER = log10(5), 1.0
WORD_LENGTHS = range(3, 25)


def _walks(value: str) -> Iterator[tuple[int, int, float]]:
    """Runs of four or more neighbouring keys; each turn adds the choice of a direction."""
    places, start, turns, last = [KEYS.get(c) for c in value], 0, 0, None
    for i in range(1, len(value) + 1):
        one, two = places[i - 1], places[i] if i < len(value) else None
        move = (two[0] - one[0], two[1] - one[1]) if one and two else None
        if move and max(map(abs, move)) == 1:
            turns, last = turns + (move != last), move
            continue
        if i - start >= 4:
            yield start, i, log10(len(KEYS) * (i - start)) + turns * log10(8)
        start, turns, last = i, 0, None


def known_pieces(value: str, ranks: Mapping[str, int]) -> Iterator[tuple[int, int, float]]:
    """Start, end and log10 of the guesses of every word, date, repeat and keyboard walk in a value."""
    lower, plain = value.translate(LOWER), value.translate(LOOKALIKES)
    for i in range(len(value)):
        for length in WORD_LENGTHS:
            if i + length <= len(value) and (rank := ranks.get(plain[i:i + length])):
                # Capitals and look-alike characters double the forms to try.
                forms = (value[i:i + length] != lower[i:i + length]) + (plain[i:i + length] != lower[i:i + length])
                yield i, i + length, log10(rank) + forms * log10(2)
    for pattern, guesses in DATES:
        for found in pattern.finditer(value):
            yield *found.span(1), guesses
    for found in REPEAT.finditer(value):
        if len(found[1]) < len(value):
            yield *found.span(), guess_cost(found[1], ranks) + log10((found.end() - found.start()) // len(found[1]))
    yield from _walks(lower)


def guess_cost(value: str, ranks: Mapping[str, int]) -> float:
    """Log10 of the guesses that the cheapest way of cutting a value into pieces takes."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, guesses in known_pieces(value, ranks):
        ending.setdefault(end, []).append((start, guesses))
    best, rest = [0.0], inf
    for end in range(1, len(value) + 1):
        rest = min(rest, best[-1] + CHOICE) + PER_CHARACTER
        best.append(min([rest] + [best[start] + CHOICE + guesses for start, guesses in ending.get(end, ())]))
    return best[-1]


def find_secrets(text: str, ranks: Mapping[str, int], least_guesses: float = LEAST_GUESSES) -> list[tuple[int, int, int]]:
    """Start, kind and end of each secret in a text, in order; kinds are numbered as in ``KINDS``.

    A password is reported where no other kind covers it, by its value alone;
    the others with all that their pattern matches.
    """
    lower = text.lower()
    hinted = any(hint in lower for hint in HINTS)
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        if kind or hinted:
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    if hinted:
        for match in CONTEXT.finditer(text):
            start, end = match.span(match.lastindex)
            if not any(a <= start and end <= b for a, _, b in found) and guess_cost(text[start:end], ranks) >= log10(least_guesses):
                found.append((start, KINDS.index("password"), end))
    return sorted(found)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words in small letters, sent on whenever many are held."""
    counts: Counter[str] = Counter()
    for batch in batches:
        words = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"].cast(pa.large_string()))).flatten().value_counts()
        for word, n in zip(words.field("values").to_pylist(), words.field("counts").to_pylist()):
            if (word := word.strip(".,;:!?\"'()")).isalpha() and len(word) in WORD_LENGTHS:
                counts[word] += n
        if len(counts) > 200_000:
            yield pa.record_batch({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})
            counts.clear()
    yield pa.record_batch({"word": pa.array(counts, pa.string()), "n": pa.array(counts.values(), pa.int64())})


def word_ranks(docs: DataFrame, most: int = DICTIONARY_WORDS) -> dict[str, int]:
    """A cracker's dictionary: common passwords, then the ``most`` most frequent words of all documents."""
    counted = docs.where("text IS NOT NULL").select("text").mapInArrow(_count_words, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = [r.word for r in counted.orderBy(F.col("n").desc(), "word").limit(most).collect()]
    return {word: rank for rank, word in reversed(list(enumerate([*COMMON_PASSWORDS, *frequent], 1)))}


def _joined(found: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def secret_spans(docs: DataFrame, least_guesses: float = LEAST_GUESSES, dictionary_words: int = DICTIONARY_WORDS) -> DataFrame:
    """The secrets of every document as ``kind:start:end``, in characters, the end not included.

    Null and empty texts have none. Repeated rows are searched each, an empty
    table gives no rows, and other columns are ignored. Returns ``doc_id``, the
    count of each kind, ``base_sha256``, a digest of the spans found by form
    alone, and ``spans``.
    """
    ranks = word_ranks(docs, dictionary_words)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(text or "", ranks, least_guesses) for text in batch["text"].to_pylist()]
            by_form = [_joined(s for s in spans if KINDS[s[1]] in PATTERNS) for spans in found]
            counts = {f"n_{name}": pa.array([sum(s[1] == kind for s in spans) for spans in found], pa.int64()) for kind, name in enumerate(KINDS)}
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts,
                                   "base_sha256": pa.array([hashlib.sha256(s.encode()).hexdigest() for s in by_form], pa.string()),
                                   "spans": pa.array(list(map(_joined, found)), pa.string())})

    columns = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, f"doc_id bigint, {columns}, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where secrets stand in every document."""
    return secret_spans(documents(spark, data_dir))
