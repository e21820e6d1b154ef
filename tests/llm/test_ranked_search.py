"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from shelfwatch.llm import ranked_search, tables
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items, keep):
    counted = [(doc_id, Counter(_words(text))) for doc_id, text in docs if _words(text)]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(word for _, c in counted for word in c)
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(_words(text))
    out = set()
    for item_id, words in wanted.items():
        scores = []
        for doc_id, counts in counted:
            size = 10 + 90 * counts.total() * n_docs // n_words
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1)))
                * (1000000000 * counts[w] // (1000 * counts[w] + 8 * size))
                for w in words & counts.keys()
            )
            if score > 0:
                scores.append((-score, doc_id))
        out |= {(item_id, k, doc_id, -score) for k, (score, doc_id) in enumerate(sorted(scores)[:keep], 1)}
    return out


def check(spark, docs, items, keep=10):
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    wanted = spark.createDataFrame(items, "item_id string, text string")
    found = [tuple(r) for r in ranked_search.search(rows, wanted, keep).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(docs, items, keep)


def _made_up(seed):
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abcdeé保9", k=rng.randrange(1, 4))) for _ in range(120)]
    text = lambda n: rng.choice([" ", ", ", "_", "\n"]).join(rng.choices(pool, [1 / (k + 1) for k in range(120)], k=n))
    docs = [(k, text(rng.choice([1, 3, 20, 200]))) for k in range(400)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, text(20000)), *((500 + k, docs[3][1]) for k in range(30))]
    items = [(f"i{k}", text(rng.choice([1, 5, 30]))) for k in range(40)]
    return docs, items + [("none", None), ("blank", "-"), ("new", "zzz"), ("twice", "a b"), ("twice", "a b"), ("twice", "c"), (None, "a")]


@pytest.mark.parametrize("seed", [1, 2])
def test_search_equals_scoring_everything(spark, seed):
    check(spark, *_made_up(seed))


def test_search_in_small_buckets_and_blocks(spark, monkeypatch):
    for name, value in {"BUCKET_DOCS": 16, "CHUNK_POSTINGS": 500, "ITEMS_AT_ONCE": 7, "BLOCK_WORDS": 150}.items():
        monkeypatch.setattr(ranked_search, name, value)
    check(spark, *_made_up(3), keep=3)


def test_search_of_the_tables(spark):
    d = tables_dir("sf0.001")
    docs = [tuple(r) for r in tables.read(spark, d, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in tables.read(spark, d, "benchmark").select("item_id", "text").collect()]
    found = {tuple(r) for r in ranked_search.benchmark_search(spark, d).collect()}
    assert found == brute(docs, [(str(i), t) for i, t in items], 10)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert ranked_search.search(docs, items).count() == 1
