"""Find passages of benchmark items in documents with a suffix automaton.

Texts are words of letters, digits and non-ASCII characters, with A-Z
lower-cased. All items of a benchmark go into one generalised suffix automaton.
Each document's words stream through it, which gives at every word the length
of the longest match that ends there. From 13 words on, the last 13 are a
window of some item; an item of fewer words is one window as a whole. Words
inside an occurrence of a window are hit, and a document of which at least a
twentieth is hit is contaminated.

``without_passages`` drops contaminated documents. ``cut_passages`` keeps them
and removes the passages themselves: spans of at least a given number of words,
and all spans of a text of which at least a given share is hit.

The automaton is sent to all executors and takes about 600 bytes a word in each
of their Python processes, so a benchmark is cut into parts of at most
``PART_WORDS`` words, or 250 MB; a larger one takes several passes over the
documents, whose hits are then joined. Items without words occur nowhere, and
rows that repeat an item id count as one item. A document without text has no
words and is clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.session import materialise

WINDOW = 13
SHARE = 20  # a document is contaminated if SHARE times its hit words reach its words
PART_WORDS = 400_000
LONG = 13  # hit spans of this many words are cut from any text

_KEPT = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_KEPT).split()


def without_spans(text: str, spans: list[tuple[int, int]], longest: int, share: int) -> str:
    """``text`` without hit words in spans of ``longest`` words, or in all spans if a ``share``-th of the text is hit.

    What lies between the words of a span goes too; the spaces and marks around it stay.
    """
    data = text.encode()
    words = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_KEPT))]
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            start, end = joined[-1][0], max(end, joined.pop()[1])
        joined.append((start, end))
    every = share * sum(end - start for start, end in joined) >= len(words)
    kept, upto = [], 0
    for start, end in joined:
        if every or end - start >= longest:
            kept.append(data[upto : words[start][0]])
            upto = words[end - 1][1]
    return b"".join([*kept, data[upto:]]).decode()


class Passages:
    """A suffix automaton over items' words that knows which items hold each window."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, words) for item, text in items if (words := words_of(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # The state whose strings include the last `window` words of what a state matches.
        self.anchor = [0] * len(self.link)
        # Items of fewer words that a match in a state can end with, as (words, item).
        self.short: list[tuple[tuple[int, str], ...]] = [()] * len(self.link)
        self.items: dict[int, set[str]] = {}
        for item, words in texts:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window:
                    self.items.setdefault(self._at(state, window), set()).add(item)
            if len(words) < window:
                whole = self._at(state, len(words))
                self.short[whole] += ((len(words), item),)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[state]
            self.short[state] += self.short[up]
            self.anchor[state] = state if self.length[up] < window <= self.length[state] else self.anchor[up]

    def _at(self, state: int, length: int) -> int:
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _copy(self, state: int, target: int, word: bytes) -> int:
        """Split off the strings of ``target`` that ``state`` reaches by ``word``."""
        copy = len(self.link)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._copy(last, target, word)
        new, state = len(self.link), last
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._copy(state, target, word)
        return new

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str], int]:
        """Spans of hit words in order, the items they come from, and the longest match."""
        follow, link, length, anchor, short, window = self.next, self.link, self.length, self.anchor, self.short, self.window
        first = follow[0]
        spans: list[tuple[int, int]] = []
        anchors, items = set(), set()
        state = matched = longest = 0
        for at, word in enumerate(words, 1):
            if state:
                while state and word not in follow[state]:
                    state = link[state]
                    matched = length[state]
            to = follow[state].get(word) if state else first.get(word)
            if to is None:
                continue
            state = to
            matched += 1
            longest = matched if matched > longest else longest
            size = 0
            if matched >= window:
                size = window
                anchors.add(anchor[state])
            for n, item in short[state]:
                if n <= matched:
                    items.add(item)
                    size = n if n > size else size
            if size:
                start = at - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))
        return spans, items.union(*(self.items[a] for a in anchors)), longest


def _passes(docs: DataFrame, benchmark: DataFrame, part_words: int) -> DataFrame:
    """doc_id, n_words, spans, items and longest of each row, over all parts of the benchmark."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    # No text has more words than half its bytes and one.
    words = items.agg(F.sum(F.floor(F.octet_length("text") / 2) + 1)).first()[0] or 0
    parts = 1 + int(words) // part_words
    schema = "doc_id long, text_hash long, n_words long, spans array<struct<start:long,end:long>>, items array<string>, longest long"
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        sent = docs.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in rows]))

        def step(batch: pa.RecordBatch, sent=sent) -> Iterator[pa.RecordBatch]:
            out = []
            for doc_id, text, text_hash in zip(*(c.to_pylist() for c in batch.columns)):
                spans, held, longest = sent.value.find(words := words_of(text))
                spans = [{"start": a, "end": b} for a, b in spans]
                out.append({"doc_id": doc_id, "text_hash": text_hash, "n_words": len(words), "spans": spans, "items": sorted(held), "longest": longest})
            fields = [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string())), ("longest", pa.int64())]
            yield pa.RecordBatch.from_pylist(out, pa.schema(fields))

        texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        texts = texts.withColumn("text_hash", F.xxhash64("text"))
        found.append(tables.map_batches(texts, step, schema))
    if parts == 1:
        return found[0]
    every = found[0]
    for other in found[1:]:
        every = every.unionByName(other)
    every = every.groupBy("doc_id", "text_hash", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"),
        F.max("longest").alias("longest"), (F.count(F.lit(1)) / parts).cast("int").alias("rows"),
    )
    return every.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows"))))


def find_passages(docs: DataFrame, benchmark: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """For every row of ``docs``: its words, hit words and items, whether it is contaminated, and the spans of hit words."""
    found = _passes(docs, benchmark, part_words)
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("upto")),
        lambda s, x: F.struct(
            (s["total"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["upto"]))).alias("total"),
            F.greatest(s["upto"], x["end"]).alias("upto"),
        ),
        lambda s: s["total"],
    )
    items = F.array_sort(F.array_distinct("items"))
    return found.withColumn("n_hit", covered).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.col("longest").alias("longest_match"), F.array_sort("spans").alias("spans"),
    )


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones; all columns and other rows stay."""
    found = find_passages(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(tables.small_side(materialise(found, "contaminated"), 16), "doc_id", "left_anti")


def cut_passages(
    docs: DataFrame, benchmark: DataFrame, longest: int = LONG, share: int = SHARE, part_words: int = PART_WORDS
) -> DataFrame:
    """``docs`` with benchmark passages removed from their texts; all rows and columns stay.

    A hit span goes if it has ``longest`` words or more. If ``share`` times the hit
    words of a text reach its words, all its hit spans go. Texts without such
    spans, null ones included, stay as they are. A benchmark of several parts takes
    one pass for each, and spans that a cut creates by joining its ends are not
    looked for again.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, starts, ends)
        return pd.Series([None if a is None else without_spans(t, list(zip(a, b)), longest, share) for t, a, b in rows], dtype=object)

    found = _passes(docs, benchmark, part_words).where(F.size("spans") > 0)
    found = materialise(found.dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", "spans"), "passages")
    text = F.col("text").cast("string")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("of"), F.xxhash64(text).alias("hash"))
    rows = rows.join(found, F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")), "left")
    hit = F.when(F.col("spans").isNotNull(), F.col("row.text").cast("string"))
    rows = rows.withColumn("left", F.coalesce(cut(hit, "spans.start", "spans.end"), F.col("row.text")))
    return rows.select(*(F.col("left").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return find_passages(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
