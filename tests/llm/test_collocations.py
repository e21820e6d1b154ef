"""Collocations against counting every phrase in Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwatch.llm import collocations, tables
from tests.conftest import tables_dir


def brute(rows, least, best):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        kept, longer = [], defaultdict(int)
        for phrase, n in found.items():
            if len(phrase) == 3 and n >= least:
                for part in (phrase[:2], phrase[1:]):
                    longer[part] = max(longer[part], n)
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= least and not (len(phrase) == 2 and phrase in longer and 100 * longer[phrase] >= 50 * a):
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def _made_up(seed, n=300):
    rng = random.Random(seed)
    pool = ["a", "b", "c", "New", "york", "été", "Été", "保湿", "x-1", "the", "of", "\x85"]
    sets = ["new york city", "a\x0bb", "the the the the", "of  the\tA"]
    text = lambda: rng.choice([" ", "  ", ", ", "\n"]).join(rng.choice(pool + sets) for _ in range(rng.choice([0, 1, 2, 30, 300])))
    return [(rng.choice(["en", "fr", "", None, "und"]), text()) for _ in range(n)] + [("en", None), ("zz", None), (None, "")]


def check(spark, rows, **limits):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    found = sorted(tuple(r) for r in collocations.collocations(docs, **limits).collect())
    assert found == brute(rows, limits.get("least", 10), limits.get("best", 2000))


def test_collocations_equal_counting_everything(spark):
    check(spark, _made_up(1))
    check(spark, _made_up(2, 20), least=2, best=15)


def test_collocations_in_many_groups(spark, monkeypatch):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", 800)
    check(spark, _made_up(3))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_collocations_of_the_tables(spark, folder):
    d = tables_dir(folder)
    rows = [tuple(r) for r in tables.read(spark, d, "documents").select("lang", "text").collect()]
    found = sorted(tuple(r) for r in collocations.document_collocations(spark, d).collect())
    assert found == brute(rows, 10, 2000)


def test_scores_beyond_64_bits_and_no_documents(spark):
    big = spark.createDataFrame([(9 * 10**15, 9 * 10**15, 10**16), (3, 3, 3)], "a long, l long, r long")
    scores = [r[0] for r in big.select(collocations._score(big.a, big.l, big.r)).collect()]
    assert scores == [900000, 1000000]
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
