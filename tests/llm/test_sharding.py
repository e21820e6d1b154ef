"""Shards: whole groups, gapless slots, and the smallest capacity against trying all cuts."""

import random
import zlib
from collections import defaultdict

import numpy as np

from shelfwatch.llm import sharding, tables
from tests.conftest import tables_dir


def check(spark, docs, tolerance=None):
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    found = sharding.shard(docs).collect()
    expected = sorted((str(i), len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts)
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in found) == expected
    slots, sizes, of_text = defaultdict(list), defaultdict(int), defaultdict(set)
    text_of = dict(texts)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        of_text[text_of[r.doc_id]].add(r.shard)
        assert 0 <= r.shard < 40 and r.law == "bytes" and r.grown_shard is None
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    if tolerance:
        assert len(sizes) == 40 and max(sizes.values()) <= tolerance * min(sizes.values())


def test_documents(spark):
    check(spark, tables.read(spark, tables_dir("sf0.1"), "documents").select("doc_id", "text"), 1.02)


def test_odd_rows(spark):
    texts = [None, None, "", "", "a", "é", "long " * 300_000, *["copy " * 50] * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(spark, docs)
    assert sharding.shard(docs.selectExpr("*", "'x' as shard", "1 as size")).count() == len(texts)
    assert sharding.shard(docs.limit(0)).count() == 0


def test_smallest_capacity():
    rng = random.Random(2)
    for _ in range(200):
        sizes, shards = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 12))], rng.randrange(1, 5)
        best = [0] + [10**9] * len(sizes)
        for _ in range(shards):  # best[k]: the smallest largest shard for the first k groups
            best = [0] + [min(max(best[j], sum(sizes[j:k])) for j in range(k + 1)) for k in range(1, len(sizes) + 1)]
        cuts = sharding.cut(np.cumsum(sizes), shards)
        assert len(cuts) == shards and cuts[-1] == sum(sizes)
        assert max(b - a for a, b in zip([0, *cuts], cuts)) == best[-1]


def test_few_slots_give_the_same_capacity(spark):
    rng = np.random.default_rng(4)
    for sizes, shards in ((rng.integers(1, 400, 5000), 7), (rng.integers(1, 9, 3000), 40), (np.append(rng.integers(1, 50, 900), 9000), 5)):
        ends = np.cumsum(sizes)
        groups = spark.createDataFrame(list(zip(ends.tolist(), sizes.tolist())), "end long, bytes long")
        few = sharding.boundaries(groups, shards, slots=300)
        assert len(few) < len(ends) and sharding.capacity(few, shards) == sharding.capacity(ends, shards)
        cuts = sharding.cut(few, shards)
        assert max(np.diff([0, *cuts])) == sharding.capacity(ends, shards) and cuts[-1] == ends[-1]
