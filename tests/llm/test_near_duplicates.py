"""Near-duplicate groups against comparing every pair of shingle sets."""

import random
import re

from shelfwatch.llm import near_duplicates, tables
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]) and top(a) != top(b):
                group[max(top(a), top(b))] = min(top(a), top(b))
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def check(spark, rows, docs=None):
    docs = spark.createDataFrame(rows, "doc_id long, text string") if docs is None else docs
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute(rows)


def test_documents(spark):
    docs = tables.read(spark, tables_dir("sf0.001"), "documents")
    check(spark, [(r.doc_id, r.text) for r in docs.collect()], docs)


def test_large_group_of_near_copies(spark, monkeypatch):
    # Made-up texts: edits of one text, some too far from it, searched in several small blocks.
    monkeypatch.setattr(near_duplicates, "BLOCK", 20)
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    rows = []
    for i in range(130):
        words = list(base)
        for _ in range(rng.randrange(10)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    check(spark, rows)


def test_odd_rows(spark):
    long = " ".join(f"word{k}" for k in range(300_000))
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", "A b\tc  d e", "é É", "É é", long, long + " end", "\x00 \x1f", "\x85\xa0x"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, n long")
    check(spark, rows, docs)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    nameless = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.kept) for r in near_duplicates.near_duplicates(nameless).collect())[:2] == [("3", True)] * 2


def test_pruning_keeps_what_could_reach_the_threshold():
    fewest = near_duplicates.fewest_matches(75, 1e-6)
    assert list(fewest) == sorted(fewest) and 0 < fewest[0] < 0.75 * 32 and fewest[-1] < 0.75 * 128
