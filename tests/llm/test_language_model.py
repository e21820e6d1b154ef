"""Language model scores: exact word counts, levels close to true counts, and better scores for text like the training text."""

import re
import zlib
from collections import Counter
from math import isclose, log10

import numpy as np

from shelfwatch.llm import language_model, tables
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


def check(spark, docs):
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(t for i, text in texts if not held(i) for t in tokens(text))
    total, under = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    expected = {}
    for i, text in texts:
        own = tokens(text)
        expected[i] = held(i), len(own), sum(counts[t] > 0 for t in own), total, sum(log10((counts[t] + 0.5) / under) for t in own)
    found = language_model.score_texts(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:4]
        assert isclose(r.base_score, expected[r.doc_id][4], rel_tol=1e-9, abs_tol=1e-9) and r.score <= 0
    return found


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 500)
    docs = tables.read(spark, tables_dir("sf0.01"), "documents").select("doc_id", "text")
    whole = check(spark, docs)
    # Nearly the same scores from a filter in several parts; other n-grams are taken for known by mistake.
    monkeypatch.setattr(language_model, "SEGMENT_ROWS", 50_000)
    monkeypatch.setattr(language_model, "FILTER_BYTES", 100_000)
    parts = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    apart = [abs(parts[r.doc_id] - r.score) / r.n_tokens for r in whole]
    assert sum(apart) <= 0.02 * len(apart)


def test_learned_text_scores_higher(spark):
    line = "the quick brown fox jumps over the lazy dog while seven wizards brew strong coffee"
    mixed = " ".join(sorted(line.split(), reverse=True))
    rows = [(k, line) for k in range(50)] + [(k, mixed) for k in range(50, 60)]
    docs = spark.createDataFrame([r for r in rows if r[0] < 50 or zlib.crc32(str(r[0]).encode()) % 5 == 1], "doc_id long, text string")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs).collect()}
    assert any(k >= 50 for k in found)
    assert all(found[0] > 2 * -10 and found[k] < found[0] for k in found if k >= 50)


def test_pairs_seen_once_count(spark):
    held = [k for k in range(100) if zlib.crc32(str(k).encode()) % 5 == 1]
    learned = [k for k in range(100) if k not in held]
    rows = [(learned[0], "red fox green owl"), (learned[1], " ".join(f"w{k}" for k in range(5000))), (held[0], "red fox green owl"), (held[1], "owl green fox red")]
    found = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[held[0]] >= 5 * log10(0.1)
    assert found[held[1]] <= found[held[0]] - 8


def test_odd_rows(spark):
    texts = [None, "", " ", "a", "A b", "a b", "é É", "word " * 200_000, "a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check(spark, docs)
    assert language_model.score_texts(docs.selectExpr("*", "'x' as score", "1 as n")).count() == len(texts)
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_levels_follow_counts():
    counts = np.array([1, 2, 3, 10, 1000, 10**6, 10**9])
    levels = np.searchsorted(language_model._STARTS, counts, "right")
    assert (np.diff(levels) > 0).all()
    assert (np.abs(language_model._VALUES[levels] / counts - 1) <= 0.5).all()
