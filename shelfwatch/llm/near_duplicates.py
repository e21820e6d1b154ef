"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Groups are the connected components of the links.

1. Each text becomes its set of distinct shingles, and a signature of 128
   minimum hashes. Documents with equal sets form a class, of which only the
   smallest id goes on, so copies are never paired.
2. Bands of four minimums are the keys of buckets. A pair at the threshold
   misses all 32 bands with a probability of 5 in a million.
3. Candidates are compared one batch of the signature at a time. With a
   uniform prior, ``m`` matches in ``n`` minimums leave a posterior of which
   the part at or above the threshold is a binomial sum; once that falls below
   the chosen miss probability the pair is dropped.
4. Survivors are confirmed on their full shingle sets.

Every bucket member is first held against the bucket's smallest document, which
settles most buckets with one pair per member. Buckets that still hold members
not linked that way are searched in blocks of bounded size; a block reports
only links that join groups it had not joined yet, never all of its pairs.

Null and blank texts have an empty set and are linked with nothing. A document
without an id is linked with nothing either. Rows that repeat an id share its
group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.llm.tokens import mix, shingle_sets, text_slices
from shelfwatch.operators.components import connected_components
from shelfwatch.session import materialise

SHINGLE = 5
PERCENT = 75
BANDS, ROWS = 32, 4
MINIMUMS = BANDS * ROWS
BATCH = 32
MISS = 1e-6
BLOCK = 512

_FACTORS = (mix(np.arange(1, MINIMUMS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (mix(np.arange(1001, MINIMUMS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minimum hashes for each shingle set; an empty set has the largest value throughout."""
    out = np.full((MINIMUMS, len(sets)), np.iinfo(np.uint32).max, np.uint32)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    full = np.flatnonzero(sizes)
    if len(full):
        values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes)[full]
        hashed, lowest = np.empty_like(values), np.empty(len(full), np.uint32)
        for k in range(MINIMUMS):
            np.multiply(values, _FACTORS[k], out=hashed)
            hashed += _SHIFTS[k]
            np.minimum.reduceat(hashed, starts, out=lowest)
            out[k, full] = lowest
    return np.ascontiguousarray(out.T)


@lru_cache
def fewest_matches(percent: int, miss: float) -> tuple[int, ...]:
    """After each batch, the fewest matches that leave a similarity of ``percent`` likelier than ``miss``."""
    share, out = percent / 100, []
    for n in range(BATCH, MINIMUMS + 1, BATCH):
        below, matches = 0.0, -1
        while below < miss:
            matches += 1
            below += comb(n + 1, matches) * share**matches * (1 - share) ** (n + 1 - matches)
        out.append(matches)
    return tuple(out)


def likely(left: np.ndarray, right: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Indexes of the signature pairs that stay possible through every batch."""
    rows = np.arange(max(len(left), len(right)))
    matches = np.zeros(len(rows), np.int64)
    for k, fewest in enumerate(fewest_matches(percent, miss)):
        part = slice(k * BATCH, (k + 1) * BATCH)
        one = left[:, part] if len(left) == 1 else left[rows, part]
        matches = matches + (one == right[rows, part]).sum(1)
        rows, matches = rows[matches >= fewest], matches[matches >= fewest]
    return rows


def similar(one: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each of ``others`` is linked with ``one``, on full sets."""
    sizes = np.fromiter(map(len, others), np.int64, len(others))
    values = np.concatenate(others)
    at = np.minimum(np.searchsorted(one, values), len(one) - 1)
    common = np.add.reduceat((one[at] == values).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= percent * (len(one) + sizes - common)


def _sets(texts: pa.Array) -> list[np.ndarray]:
    return [s for _, data, offsets in text_slices(texts) for s in shingle_sets(data, offsets, SHINGLE)]


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(len(column), MINIMUMS)


def _sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row, data, offsets in text_slices(batch.column("text")):
        sets = list(shingle_sets(data, offsets, SHINGLE))
        found = signatures(sets)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").slice(row, len(sets)),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([s.tobytes() for s in found], pa.binary()),
            ],
            ["doc_id", "n_shingles", "content", "signature"],
        )


def _bands(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    parts = _matrix(batch.column("signature")).reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for k in range(ROWS):
        keys = mix(keys + parts[:, :, k])
    ids = np.repeat(batch.column("doc_id").to_numpy(), BANDS)
    yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["bucket", "doc_id"])


def _with_both(pairs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """Attach ``column`` of both documents to each pair."""
    for end in ("a", "b"):
        pairs = pairs.join(found.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
    return pairs


def _ids_of(pairs: DataFrame) -> DataFrame:
    return materialise(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")


def _confirm(percent: int):
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        left, right = _sets(batch.column("text_a")), _sets(batch.column("text_b"))
        linked = [len(a) > 0 < len(b) and bool(similar(a, [b], percent)[0]) for a, b in zip(left, right)]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return step


def _prune(percent: int, miss: float):
    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = likely(_matrix(batch.column("signature_a")), _matrix(batch.column("signature_b")), percent, miss)
        yield batch.select(["a", "b"]).take(pa.array(rows))

    return step


def _search_block(percent: int, miss: float):
    """Links between members of one block of a bucket that join groups not yet joined."""

    def step(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, part, low, high = (table.column(c).to_numpy() for c in ("doc_id", "part", "low", "high"))
        group = table.column("known").to_numpy().copy()
        signs, sets = _matrix(table.column("signature").combine_chunks()), _sets(table.column("text"))
        within = low[0] == high[0]
        links: list[tuple[int, int]] = []
        for k in range(len(ids) - 1):
            rest = np.arange(k + 1, len(ids))
            rest = rest[(group[rest] != group[k]) & (within | (part[rest] != part[k]))]
            if len(rest):
                rest = rest[likely(signs[k : k + 1], signs[rest], percent, miss)]
            if len(rest):
                for other in rest[similar(sets[k], [sets[x] for x in rest], percent)]:
                    if group[other] != group[k]:
                        links.append((ids[k], ids[other]))
                        group[group == group[other]] = group[k]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return step


def near_duplicates(docs: DataFrame, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    ``percent`` is the least similarity of a link, ``miss`` the posterior
    probability at which a candidate is given up. The bands are laid out for
    links of 75 percent or more.
    """
    if percent < PERCENT:
        raise ValueError(f"the bands find links of {PERCENT} percent or more, not {percent}")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = materialise(
        tables.map_batches(docs, _sketch, "doc_id long, n_shingles long, content binary, signature binary"), "sketches"
    )
    copies = sketches.where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")
    )
    copies = materialise(copies.where("n > 1 and first is not null").select("content", "first"), "copies")
    classed = sketches.join(tables.small_side(copies, 40), "content", "left").withColumn("first", F.coalesce("first", "doc_id"))

    alone = classed.where("content is not null and doc_id = first").select("doc_id", "signature")
    banded = materialise(tables.map_batches(alone, _bands, "bucket long, doc_id long"), "bands")
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("members"),
    )
    # Buckets of the same documents need one search.
    buckets = buckets.where("n > 1").groupBy("leader", "n", "members").agg(F.min("bucket").alias("bucket"))
    buckets = materialise(buckets.select("bucket", "leader", "n"), "buckets")
    members = materialise(banded.join(tables.small_side(buckets, 32), "bucket"), "members")

    signs = alone.join(tables.small_side(materialise(members.select("doc_id").distinct(), "ids"), 16), "doc_id", "left_semi")
    signs = materialise(signs, "signatures")
    pairs = members.where("doc_id != leader").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
    pairs = materialise(
        tables.map_batches(_with_both(pairs, signs, "signature"), _prune(percent, miss), "a long, b long"), "candidates"
    )
    texts = docs.join(tables.small_side(_ids_of(pairs), 16), "doc_id", "left_semi")
    texts = materialise(texts, "texts")
    led = materialise(tables.map_batches(_with_both(pairs, texts, "text"), _confirm(percent), "a long, b long"), "links")

    links = led.unionByName(_links_within(docs, members, signs, led, percent, miss))
    groups = connected_components(links, "a", "b")
    return (
        classed.join(tables.small_side(groups, 32), F.col("first") == F.col("node"), "left")
        .withColumn("component_id", F.coalesce("component", "first"))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _links_within(docs: DataFrame, members: DataFrame, signs: DataFrame, led: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links of buckets in which some members are not linked with the leader."""
    known = led.select(F.col("a").alias("leader"), F.col("b").alias("doc_id"), F.lit(True).alias("led"))
    open_ = materialise(
        members.where("n > 2").join(known, ["leader", "doc_id"], "left").select(
            "bucket", "doc_id", "n", F.when(F.col("led") | (F.col("doc_id") == F.col("leader")), F.col("leader")).otherwise(F.col("doc_id")).alias("known")
        ),
        "open-buckets",
    )
    unsettled = open_.groupBy("bucket").agg(F.min("known").alias("x"), F.max("known").alias("y")).where("x != y").select("bucket")
    open_ = materialise(open_.join(materialise(unsettled, "unsettled"), "bucket", "left_semi"), "unsettled-members")
    texts = docs.join(tables.small_side(materialise(open_.select("doc_id").distinct(), "ids"), 16), "doc_id", "left_semi")
    texts = materialise(texts, "texts")
    parts = F.ceil(F.col("n") / BLOCK)
    blocks = (
        open_.withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
    )
    blocks = blocks.join(signs, "doc_id").join(texts, "doc_id")
    return blocks.groupBy("bucket", "low", "high").applyInArrow(_search_block(percent, miss), "a long, b long")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group in ``docs``, with all its columns, and all rows without an id.

    Rows that repeat an id share its fate.
    """
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(tables.small_side(materialise(copies, "dropped"), 16), "doc_id", "left_anti")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of it stays."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
