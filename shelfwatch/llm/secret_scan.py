"""Find credentials in texts: known shapes, and stretches that look random.

Known shapes are values assigned to a password-like name (``assign``), access
key ids (``access``) and long hexadecimal strings (``hex``). Anything else that
could be a key is a candidate string, an unbroken run of at least 20 letters,
digits and ``+/_=-``. A window slides over each candidate's runs of one
character class, and its Shannon entropy is kept up to date by counting the
character that enters and the one that leaves. Windows above the class's limit
form a span of kind ``entropy``, except those that touch a match of the allow-list
(UUIDs, examples, alphabets). Spans that consist of words joined as in a path and
spans inside a known shape are not added; neither rule removes a known shape.

Positions are code points, ends exclusive. A null text is an empty one.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from math import log2

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import tables

KINDS = ("assign", "access", "hex", "entropy")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Runs of a character class, and the bits per character from which a window counts as random.
CLASSES = ((re.compile(r"[0-9A-Fa-f]{20,}"), 3.0), (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.85))
# Linear patterns only: a candidate may be millions of characters long.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
    r"EXAMPLE",
    r"(?i:(?:0123456789)?(?:abcdefghijklmnopqrstuvwxyz|abcdefghijkl)++(?:0?123456789)?)",
)
# Numbers and words in lower, upper, title or camel case, with up to three digits at their end.
_PART = r"(?:[0-9]++|(?:[A-Z]++(?![a-z])|[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+)[0-9]{0,3}+)"
PATH = re.compile(rf"(?<![A-Za-z0-9]){_PART}(?:[/_-]++{_PART})++")

_TERMS = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]

Span = tuple[int, int, int]  # start, place in KINDS, end


def random_stretches(run: str, limit: float) -> Iterator[tuple[int, int]]:
    """Joined windows of ``run`` whose entropy is at least ``limit`` bits per character."""
    counts = dict.fromkeys(run, 0)
    total, start, end = 0.0, -1, -1
    for k, char in enumerate(run):
        n = counts[char]
        counts[char] = n + 1
        total += _TERMS[n + 1] - _TERMS[n] if n < WINDOW else 0.0
        if k + 1 < WINDOW:
            continue
        if log2(WINDOW) - total / WINDOW >= limit:
            if k + 1 - WINDOW > end:
                if end > 0:
                    yield start, end
                start = k + 1 - WINDOW
            end = k + 1
        old = run[k + 1 - WINDOW]
        counts[old] -= 1
        total -= _TERMS[counts[old] + 1] - _TERMS[counts[old]]
    if end > 0:
        yield start, end


def _within(spans: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether one of the spans, which are in order and don't overlap, holds a stretch."""
    place = bisect_right(spans, start, key=lambda span: span[0]) - 1
    return place >= 0 and end <= spans[place][1]


def find_secrets(text: str, allowed: re.Pattern) -> list[Span]:
    """All spans of ``text`` in order of start, then kind."""
    lower = text.lower()
    assigned = []
    if any(name in lower for name in NAMES):
        assigned = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found = [(a, 0, b) for a, b in assigned]
    for whole in CANDIDATE.finditer(text):
        at, run = whole.start(), whole.group()
        access = [(at + m.start(), at + m.end()) for m in ACCESS.finditer(run) if len(m[0]) >= 20]
        digits = [(at + m.start(), at + m.end()) for m in HEX.finditer(run) if len(m[0]) >= 24]
        found += [(a, kind, b) for kind, spans in ((1, access), (2, digits)) for a, b in spans]
        harmless = [m.span() for m in allowed.finditer(run)]
        between = list(zip([0, *(b for _, b in harmless)], [*(a for a, _ in harmless), len(run)]))
        paths = [(at + m.start(), at + m.end()) for m in PATH.finditer(run)]
        holding = [assigned, access, digits, paths]
        for runs, limit in CLASSES:
            added = []
            for part in (m for a, b in between for m in runs.finditer(run, a, b)):
                start = at + part.start()
                stretches = [(start + a, start + b) for a, b in random_stretches(part.group(), limit)]
                added += [(a, b) for a, b in stretches if not any(_within(spans, a, b) for spans in holding)]
            holding.append(added)
            found += [(a, 3, b) for a, b in added]
    return sorted(found)


def _pattern(allowed: tuple[str, ...]) -> re.Pattern:
    return re.compile("|".join(f"(?:{x})" for x in allowed) or r"(?!)")


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """doc_id, the number of each known shape, a digest of their spans, and all spans, for every row of ``docs``."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pattern = _pattern(allowed)
        found = [find_secrets(t.as_py() or "", pattern) for t in batch.column("text")]
        known = [[s for s in spans if s[1] < 3] for spans in found]
        counts = [pa.array([sum(s[1] == k for s in spans) for spans in known], pa.int64()) for k in range(3)]
        digests = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in known]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts, pa.array(digests, pa.string()), pa.array(map(_joined, found), pa.string())],
            ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return tables.map_batches(
        docs, step, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redact(text: str, pattern: re.Pattern, mark: str) -> str:
    parts, at = [], 0
    for start, _, end in find_secrets(text, pattern):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def without_secrets(docs: DataFrame, mark: str = "[secret]", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; other columns and null texts stay as they are."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        pattern = _pattern(allowed)
        return texts.map(lambda t: redact(t, pattern, mark), na_action="ignore")

    return docs.withColumn("text", cleaned(F.col("text").cast("string")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan(tables.read(spark, tables_dir, "documents"))
