"""The best documents for each item of a query set, by weighted words, found exactly.

A document is a vector of impacts: how much each word counts in it, given the
word's occurrences and the document's length. An item is a vector of word
weights, higher for rarer words. The score is their inner product. Each task sorts
its documents by the length of their vectors and cuts them into buckets. By
Cauchy and Schwarz no score in a bucket exceeds the product of both lengths, so a
bucket is skipped for every item whose current best documents all score higher.
Inside a bucket, an item's heaviest words are read first and bound what the others
can add. What is left is scored in integers.

Words are told apart by 64-bit hashes. Each task passes on its best documents of
every item, and only those meet. Items are taken in blocks of a bounded number of
words, each in passes of its own, so that what every task holds doesn't grow with
the query set.

A null or empty text has no words: such a document isn't counted and such an item
finds nothing. Items with the same id are one item with the words of all of them;
documents with the same id are ranked apart,
and those without one appear as -1. Equal scores go to the smallest
doc_id. Extra columns are ignored and empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.llm.tokens import text_slices, word_hashes
from shelfwatch.session import materialise

BEST = 10
BLOCK_WORDS = 1 << 20  # words of the items handled at once
BUCKET_DOCS = 512
CHUNK_POSTINGS = 1 << 20  # words read before documents are sorted into buckets
ITEMS_AT_ONCE = 1024
HEAVY = 0.6  # share of an item's squared length that its first-read words make up
SCALE, SMOOTHING, FLAT = 1_000_000_000, 8, 10  # impact: SCALE * tf / (1000 * tf + SMOOTHING * length)

_SPACE = 32
# Digits, letters and everything beyond ASCII belong to words.
_WORDS = np.full(256, _SPACE, np.uint8)
_WORDS[48:58], _WORDS[65:91], _WORDS[97:123] = np.arange(48, 58), np.arange(65, 91), np.arange(97, 123)
_WORDS[128:] = np.arange(128, 256)


def _rows_of_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row, the words' hashes, and the words before each row, for some rows at a time."""
    for row, data, offsets in text_slices(texts):
        yield row, *word_hashes(_WORDS[data], offsets)


def item_words(items: DataFrame) -> DataFrame:
    """item_id and the distinct words of each item, as hashes."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, words, at in _rows_of_words(batch.column("text")):
            held = [np.unique(words[a:b].view(np.int64)) for a, b in zip(at[:-1], at[1:])]
            ids = batch.column("item_id").slice(row, len(held))
            yield pa.RecordBatch.from_arrays([ids, pa.array(held, pa.list_(pa.int64()))], ["item_id", "words"])

    texts = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    found = tables.map_batches(texts, step, "item_id string, words array<long>")
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("words")).where(F.size("words") > 0)


def _blocks(items: DataFrame) -> Iterator[tuple[list[str | None], list[list[int]]]]:
    """Ids and words of the items, as many at a time as hold BLOCK_WORDS words."""
    ids, words, size = [], [], 0
    for row in items.toLocalIterator():
        ids.append(row.item_id)
        words.append(row.words)
        size += len(row.words)
        if size >= BLOCK_WORDS:
            yield ids, words
            ids, words, size = [], [], 0
    if ids:
        yield ids, words


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, number of words, and the document's words of the sorted ``vocabulary`` with their occurrences.

    Only documents with a word at all have a row. ``terms`` and ``times`` hold
    32-bit numbers.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for row, words, at in _rows_of_words(batch.column("text")):
            sizes = np.diff(at)
            place = np.minimum(np.searchsorted(known, words), len(known) - 1)
            hit = known[place] == words
            doc = np.repeat(np.arange(len(sizes)), sizes)[hit]
            pairs, times = np.unique(doc * len(known) + place[hit], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(1, len(sizes) + 1) * len(known))
            terms, times = (pairs % len(known)).astype(np.int32), times.astype(np.int32)
            cut = list(zip([0, *ends[:-1].tolist()], ends.tolist()))
            kept = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(row, len(sizes)).take(pa.array(kept)),
                    pa.array(sizes[kept].astype(np.int64)),
                    *(pa.array([column[cut[k][0] : cut[k][1]].tobytes() for k in kept], pa.binary()) for column in (terms, times)),
                ],
                ["doc_id", "n_words", "terms", "times"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return tables.map_batches(texts, step, "doc_id long, n_words long, terms binary, times binary")


def _holders(found: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each word of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "docs"])

    parts = tables.map_all(found.select("terms"), run, "term long, docs long")
    out = np.zeros(size, np.int64)
    for row in parts.groupBy("term").agg(F.sum("docs").alias("docs")).toLocalIterator():
        out[row.term] = row.docs
    return out


class Items:
    """A block of items as vectors of word weights, with each item's heaviest words first."""

    def __init__(self, words: list[np.ndarray], weights: np.ndarray):
        item = np.repeat(np.arange(len(words)), [len(w) for w in words])
        term = np.concatenate(words)
        order = np.lexsort((-weights[term], item))
        self.item, self.term = item[order], term[order]
        self.weight = weights[self.term]
        square = self.weight.astype(np.float64) ** 2
        self.size = len(words)
        self.length = np.sqrt(np.bincount(self.item, square, self.size))
        before = np.cumsum(square) - square
        first = np.searchsorted(self.item, np.arange(self.size))
        self.heavy = before - before[first][self.item] < HEAVY * self.length[self.item] ** 2
        self.rest = self.length**2 - np.bincount(self.item, square * self.heavy, self.size)


def _meet(items: Items, chosen: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair ``chosen`` words of items with the places of the same words in the sorted ``term``."""
    start = np.searchsorted(term, items.term[chosen])
    count = np.searchsorted(term, items.term[chosen], "right") - start
    skip = np.repeat(np.cumsum(count) - count, count)
    return np.repeat(chosen, count), np.arange(count.sum()) - skip + np.repeat(start, count)


class Best:
    """The best documents of each item so far."""

    def __init__(self, items: int, keep: int):
        self.keep, self.floor = keep, np.ones(items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = (np.concatenate(pair) for pair in ((self.item, item), (self.doc, doc), (self.score, score)))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        kept = rank < self.keep
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        full = rank == self.keep - 1
        self.floor[item[full]] = score[full]


def _search_bucket(items: Items, best: Best, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, at_once: int) -> None:
    """Compare one bucket's documents, given as words sorted by term, with all items that it may still serve."""
    square = impact.astype(np.float64) ** 2
    length = np.bincount(doc, square, len(ids))
    open_items = np.flatnonzero(items.length * np.sqrt(length.max(initial=0)) * (1 + 1e-9) >= best.floor)
    for some in np.array_split(open_items, -(-len(open_items) // at_once)) if len(open_items) else ():
        local = np.full(items.size, -1)
        local[some] = np.arange(len(some))
        at, hit = _meet(items, np.flatnonzero((local[items.item] >= 0) & items.heavy), term)
        cell = local[items.item[at]] * len(ids) + doc[hit]
        cells = len(some) * len(ids)
        sums = np.bincount(cell, items.weight[at] * impact[hit].astype(np.float64), cells).reshape(len(some), -1)
        left = length - np.bincount(cell, square[hit], cells).reshape(len(some), -1)
        bound = sums + np.sqrt(items.rest[some][:, None] * np.maximum(left, 0))
        likely = bound * (1 + 1e-9) + 1e-3 >= best.floor[some][:, None]
        # Exact scores of what is left, over all words.
        at, hit = _meet(items, np.flatnonzero(local[items.item] >= 0), term)
        row, column = local[items.item[at]], doc[hit]
        kept = likely[row, column]
        cell, order = np.unique(row[kept] * len(ids) + column[kept], return_inverse=True)
        score = np.zeros(len(cell), np.int64)
        np.add.at(score, order, (items.weight[at] * impact[hit])[kept])
        good = score >= best.floor[some][cell // len(ids)]
        best.add(some[cell[good] // len(ids)], ids[cell[good] % len(ids)], score[good])


def _search(found: DataFrame, items: Items, docs: int, words: int, keep: int) -> DataFrame:
    """Each task's best documents of each item: item (its place in the block), doc_id and score."""
    sent = found.sparkSession.sparkContext.broadcast(items)
    in_bucket, in_chunk, at_once = BUCKET_DOCS, CHUNK_POSTINGS, ITEMS_AT_ONCE

    def search_chunk(best: Best, chunk: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(chunk)
        ids = table["doc_id"].combine_chunks().fill_null(-1).to_numpy()
        terms = table["terms"].to_pylist()
        doc = np.repeat(np.arange(len(ids)), [len(t) // 4 for t in terms])
        term = np.frombuffer(b"".join(terms), np.int32).astype(np.int64)
        times = np.frombuffer(b"".join(table["times"].to_pylist()), np.int32).astype(np.int64)
        size = FLAT + 90 * table["n_words"].to_numpy() * docs // words
        impact = SCALE * times // (1000 * times + SMOOTHING * size[doc])
        length = np.bincount(doc, impact.astype(np.float64) ** 2, len(ids))
        place = np.empty(len(ids), np.int64)
        by_length = np.argsort(-length, kind="stable")
        place[by_length] = np.arange(len(ids))
        order = np.lexsort((term, place[doc] // in_bucket))
        doc, term, impact = place[doc][order], term[order], impact[order]
        cuts = np.searchsorted(doc // in_bucket, np.arange(-(-len(ids) // in_bucket) + 1))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            held = ids[by_length[k * in_bucket : (k + 1) * in_bucket]]
            _search_bucket(sent.value, best, held, doc[a:b] - k * in_bucket, term[a:b], impact[a:b], at_once)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, chunk, size = Best(sent.value.size, keep), [], 0
        for batch in batches:
            chunk.append(batch)
            size += batch.nbytes // 8
            if size >= in_chunk:
                search_chunk(best, chunk)
                chunk, size = [], 0
        if chunk:
            search_chunk(best, chunk)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.item, best.doc, best.score)], ["item", "doc_id", "score"])

    return tables.map_all(found, run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, keep: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``keep`` best documents with a score above 0."""
    spark = docs.sparkSession
    found = []
    for ids, words in _blocks(materialise(item_words(items), "item-words")):
        hashes = [np.array(w, np.int64).view(np.uint64) for w in words]
        vocabulary = np.unique(np.concatenate(hashes))
        held = materialise(postings(docs, vocabulary), "postings")
        total = held.agg(F.count(F.lit(1)).alias("docs"), F.sum("n_words").alias("words")).first()
        if not total.docs:
            break
        weights = np.floor(1000 * np.log((2 * total.docs + 2) / (2 * _holders(held, len(vocabulary)) + 1))).astype(np.int64)
        block = Items([np.searchsorted(vocabulary, h) for h in hashes], weights)
        names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id string")
        best = _search(held, block, total.docs, total.words, keep)
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
        found.append(best.withColumn("rank", rank).where(F.col("rank") <= keep).join(F.broadcast(names), "item"))
    if not found:
        return spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    every = found[0]
    for other in found[1:]:
        every = every.unionByName(other)
    return every.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
