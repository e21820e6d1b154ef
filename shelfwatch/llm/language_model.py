"""Score texts with a word-pair model kept in a log-frequency Bloom filter.

Words and pairs of neighbouring words are counted over all training texts. A
count is rounded down to a level on a logarithmic scale, and the filter holds
the n-gram once for each level up to its own; asking for one level after the
other until the filter says no gives the count back. A token's probability mixes
the share of its pair among all pairs with the same first word and the smoothed
share of the word itself.

The filter is built in segments, each in a task of its own. What is sent to the
executors at a time is at most ``FILTER_BYTES`` (or one segment); a larger filter
takes several passes over the texts, each of which adds the levels it knows.

``base_score`` uses exact word counts: the most frequent words' are sent to all
executors, and tokens that are not among these are joined with the full table.

Tokens are words with A-Z lower-cased, and one end for each text. A null text is
an empty one. Without training texts every token has the same chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.llm.tokens import mix, text_slices, word_hashes
from shelfwatch.session import materialise

FOLDS, HELD_OUT = 5, 1
PAIR_WEIGHT = 0.2
SCALE = 1.5
LEVELS = 120
BITS, PROBES = 12, 4
FREQUENT = 200_000
SEGMENT_ROWS = 1 << 18
FILTER_BYTES = 128 << 20
COUNTED_ROWS = 1_000_000

_U = np.uint64
_END = 0x5851F42D4C957F2D
_STARTS = np.ceil(SCALE ** np.arange(LEVELS + 1) - 1e-9)  # the smallest count of each level
_VALUES = np.append(0, (_STARTS[:-1] + np.maximum(_STARTS[1:] - 1, _STARTS[:-1])) / 2)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of a slice's texts, each followed by its end, and where each text starts."""
    words, at = word_hashes(data, offsets)
    return np.insert(words, at[1:], _U(_END)), at + np.arange(len(at))


def pairs(found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it; a text's first token follows an end."""
    before = np.empty_like(found)
    before[1:] = found[:-1]
    before[at[:-1]] = _END
    return mix(before * _U(0xD6E8FEB86659FD93) + found)


def _merged(seen: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, places = np.unique(np.concatenate([k for k, _ in seen]), return_inverse=True)
    counts = np.bincount(places, np.concatenate([n for _, n in seen])).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["gram", "n"])


def _counter(of_pairs: bool):
    """Counts of n-grams, added up over a good part of a task's texts before they are sent on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = [], 0
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                found, at = tokens(data, offsets)
                seen.append(np.unique(pairs(found, at) if of_pairs else found, return_counts=True))
                rows += len(seen[-1][0])
                if rows >= COUNTED_ROWS:
                    yield _merged(seen)
                    seen, rows = [], 0
        if seen:
            yield _merged(seen)

    return run


def _bits(keys: np.ndarray, level: int, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The places of each n-gram at ``level`` within its segment."""
    hashed = mix(keys + _U((level * 0x9E3779B97F4A7C15) & (2**64 - 1)))
    first, step = hashed & _U(0xFFFFFFFF), (hashed >> _U(32)) | _U(1)
    for _ in range(PROBES):
        yield first % sizes
        first = first + step


def _segment(table: pa.Table) -> pa.Table:
    """One segment of the filter from the counts of its n-grams."""
    keys, places = np.unique(table.column("gram").to_numpy().view(np.uint64), return_inverse=True)
    levels = np.searchsorted(_STARTS, np.bincount(places, table.column("n").to_numpy()), "right")
    size = max(64, int(levels.sum()) * BITS // 8 * 8 + 8)
    bits = np.zeros(size, bool)
    for level in range(1, levels.max(initial=0) + 1):
        for place in _bits(keys[levels >= level], level, _U(size)):
            bits[place] = True
    return pa.table({"segment": table.column("segment")[:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


class Filter:
    """The segments ``first`` up to ``first + len(parts)`` of ``segments``."""

    def __init__(self, segments: int, first: int, parts: list[bytes]):
        self.segments, self.first = segments, first
        self.sizes = np.array([len(p) * 8 for p in parts], np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(parts), np.uint8)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each n-gram; 0 for those that the filter doesn't hold or that belong to other segments."""
        out = np.zeros(len(keys), np.uint8)
        segment = (keys % _U(self.segments)).astype(np.int64) - self.first
        rows = np.flatnonzero((segment >= 0) & (segment < len(self.sizes)))
        for level in range(1, LEVELS + 1):
            if not len(rows):
                break
            held, own = np.ones(len(rows), bool), segment[rows]
            for place in _bits(keys[rows], level, self.sizes[own]):
                place = place + self.starts[own]
                held &= (self.data[place >> _U(3)] >> (place & _U(7)).astype(np.uint8)) & 1 == 1
            rows = rows[held]
            out[rows] = level
        return out


def _known(part: Filter, keys: np.ndarray) -> np.ndarray:
    different, places = np.unique(keys, return_inverse=True)
    return part.levels(different)[places]


def build_filter(texts: DataFrame, words: DataFrame, total: int) -> Iterator[Filter]:
    """The filter of all n-grams of ``texts``, in parts that may be sent to all executors."""
    segments = 1 + total // SEGMENT_ROWS
    counted = tables.map_all(texts, _counter(True), "gram long, n long").unionByName(words.select("gram", "n"))
    # Unsigned remainder of the hash.
    high, low = F.shiftrightunsigned("gram", 32), F.col("gram").bitwiseAND(F.lit(0xFFFFFFFF))
    counted = counted.withColumn("segment", (high % segments * (2**32 % segments) + low) % segments)
    built = materialise(counted.groupBy("segment").applyInArrow(_segment, "segment long, bits binary"), "filter")
    parts: list[bytes] = []
    first = 0
    empty = bytes(8)
    for row in built.orderBy("segment").toLocalIterator():
        while first + len(parts) < row.segment:
            parts.append(empty)
        if parts and sum(map(len, parts)) + len(row.bits) > FILTER_BYTES:
            yield Filter(segments, first, parts)
            first, parts = first + len(parts), []
        parts.append(bytes(row.bits))
    yield Filter(segments, first, parts or [empty])


def _add_levels(sent):
    """Add to each text's levels, one byte for each token and then one for each pair, those that a part knows."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, data, offsets in text_slices(batch.column("text")):
            found, at = tokens(data, offsets)
            one, two = _known(sent.value, found), _known(sent.value, pairs(found, at))
            part = batch.slice(row, len(at) - 1)
            levels = []
            for old, a, b in zip(part.column("levels").to_pylist(), at[:-1], at[1:]):
                new = np.concatenate([one[a:b], two[a:b]])
                levels.append((np.frombuffer(old, np.uint8) | new if old else new).tobytes())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(levels, pa.binary())], part.schema.names)

    return step


def _scorer(total: int, different: int, documents: int, frequent):
    """Scores from the levels, and base scores as far as the frequent words go."""
    missing = total + 0.5 * (different + 1)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words, counts = frequent.value
        for row, data, offsets in text_slices(batch.column("text")):
            found, at = tokens(data, offsets)
            part = batch.slice(row, len(at) - 1)
            levels = [np.frombuffer(x, np.uint8).reshape(2, -1) for x in part.column("levels").to_pylist()]
            one, two = (_VALUES[x] for x in np.concatenate(levels, axis=1))
            before = np.empty_like(one)
            before[1:] = one[:-1]
            before[at[:-1]] = documents
            share = np.minimum(two / np.maximum(before, 1), 1)
            logs = np.log10(PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * np.minimum((one + 0.5) / missing, 1))
            place = np.minimum(np.searchsorted(words, found), max(0, len(words) - 1))
            held = words[place] == found if len(words) else np.zeros(len(found), bool)
            base = np.where(held, np.log10((counts[place] + 0.5) / missing), 0) if len(words) else np.zeros(len(found))
            others = np.append(0, np.cumsum(~held))[at].astype(np.int32)
            sums = [np.add.reduceat(x, at[:-1]) for x in (held.astype(np.int64), base, logs)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(at)), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(others), pa.array(found[~held].view(np.int64)))],
                ["doc_id", "n_tokens", "n_frequent", "frequent_score", "score", "others"],
            )

    return step


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text), learned from those that aren't held out."""
    context = docs.sparkSession.sparkContext
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = docs.where(~held_out).select("text")
    words = tables.map_all(texts, _counter(False), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    words = materialise(words, "words")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    documents = sum(r.n for r in words.where(F.col("gram") == _END).collect())
    top = words.orderBy(F.desc("n"), "gram").limit(FREQUENT).toArrow()
    keys, counts = top.column("gram").to_numpy().view(np.uint64), top.column("n").to_numpy()
    frequent = context.broadcast((keys[np.argsort(keys)], counts[np.argsort(keys)]))

    known = docs.withColumn("levels", F.lit(None).cast("binary"))
    for number, part in enumerate(build_filter(texts, words, total)):
        known = materialise(known, "levels") if number else known
        known = tables.map_batches(known, _add_levels(context.broadcast(part)), "doc_id long, text string, levels binary")
    schema = "doc_id long, n_tokens long, n_frequent long, frequent_score double, score double, others array<long>"
    scored = tables.map_batches(known, _scorer(total, different, documents, frequent), schema)
    scored = materialise(scored.withColumn("row", F.monotonically_increasing_id()), "scores")

    count = F.coalesce("n", F.lit(0))
    rare = scored.select("row", F.explode("others").alias("gram")).join(words, "gram", "left").groupBy("row").agg(
        F.sum(F.log10((count + 0.5) / F.lit(total + 0.5 * (different + 1)))).alias("rare_score"), F.count("n").alias("n_rare")
    )
    return scored.drop("others").join(rare, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log probability of every document."""
    return score_texts(tables.read(spark, tables_dir, "documents"))
