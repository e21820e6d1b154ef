"""Benchmark passages against comparing every window of every item."""

import hashlib
import random
import re

import pytest

from shelfwatch.llm import benchmark_passages, tables
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(13, len(w))
        for k in range(len(w) - size + 1 if w and item is not None else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = []
    for doc, text in docs:
        w, hit, held = words(text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    held |= found
        digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        out.append((doc, len(w), len(hit), len(held), digest, bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def rows(table):
    return [tuple(r) for r in table.collect()]


def check(docs, items, **kw):
    found = benchmark_passages.find_passages(docs, items, **kw)
    assert sorted((tuple(r)[:6] for r in found.collect()), key=str) == brute(rows(docs.select("doc_id", "text")), rows(items.select("item_id", "text")))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    check(*(tables.read(spark, tables_dir(folder), t) for t in ("documents", "benchmark")))


@pytest.mark.parametrize("part_words", [2_000_000, 400])
def test_few_different_words(spark, part_words):
    rng = random.Random(3)
    text = lambda n, letters: " ".join(rng.choice(letters) for _ in range(n))
    items = [(k, text(rng.randrange(1, 40), "ab")) for k in range(20)] + [(5, text(14, "abc")), (6, "a b c"), (7, ""), (8, None), (None, "a b")]
    docs = [(k, text(rng.randrange(300), "abcd")) for k in range(60)] + [(60, None), (61, ""), (62, "a"), (62, "a"), (63, "A-b,C! é"), (64, "abcd " * 200_000)]
    items, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    check(docs.selectExpr("*", "'x' as items", "3 as n_words"), items, part_words=part_words)
    check(docs.limit(0), items)
    check(docs, items.limit(0))


def test_contaminated_documents_go(spark):
    item = " ".join(f"w{k}" for k in range(20))
    docs = spark.createDataFrame([(1, f"x {item}", "a"), (2, "clean text", "b"), (3, None, "c"), (4, item + " y" * 1000, "d")], "doc_id long, text string, spans string")
    left = benchmark_passages.without_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(rows(left)) == sorted(rows(docs.where("doc_id != 1")))


@pytest.mark.parametrize("part_words", [400_000, 30])
def test_passages_are_cut(spark, part_words):
    item, short = " ".join(f"w{k}" for k in range(20)), "one, two three"
    texts = [
        ("Before: " + item.replace(" ", ", ").upper() + "! After. " + "y " * 1000, "Before: ! After. " + "y " * 1000),
        (item, ""),
        ("é " * 10 + item[: item.index(" w12")] + " é", None),  # twelve words are no passage
        ("Say One two; THREE. " + "y " * 10, "Say . " + "y " * 10),
        ("Say one two three. " + "y " * 1000, None),  # too short to go from a long text
        (f"{item} x {item} {short} z", " x  z"),
        ("clean \x00 text", None), ("", None), (None, None),
    ]
    rows = [(k if k != 1 else None, text, "x", k) for k, (text, _) in enumerate(texts)] * 2 + [(0, "another text with this id", "x", 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, row long")
    items = spark.createDataFrame([(1, item), (2, short), (3, " ".join(item.split()[5:19])), (4, None)], "item_id long, text string")
    left = benchmark_passages.cut_passages(docs, items, part_words=part_words)
    after = {k: text if cut is None else cut for k, (text, cut) in enumerate(texts)} | {20: "another text with this id"}
    assert left.columns == docs.columns
    assert sorted(map(str, left.collect())) == sorted(str(r) for r in spark.createDataFrame([(i, after[k], s, k) for i, _, s, k in rows], docs.schema).collect())
    assert benchmark_passages.cut_passages(docs.limit(0), items).count() == 0
