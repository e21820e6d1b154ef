"""Licence notices: exact lines, changed words, and texts without any."""

import random

from shelfwatch.llm import licences, tables
from tests.conftest import tables_dir

LINES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Released under the MIT License": "MIT",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
}


def test_documents(spark):
    docs = tables.read(spark, tables_dir("sf0.1"), "documents").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    found = licences.find_licences(docs).collect()
    assert len(found) == len(texts) and any(r.n_notices for r in found)
    for r in found:
        text = texts[r.doc_id]
        expected = sorted((text.find(line, k), name) for line, name in LINES.items() for k in range(len(text)) if text.startswith(line, k)) if "icense" in text or "CC BY" in text else []
        assert [(n.start, n.licence) for n in r.notices] == sorted(set(expected)), (r, expected)


def test_odd_rows(spark):
    gnu = "This work is licensed under the GNU General Public License, version 3"
    texts = [
        None, "", "License", "é " + gnu.upper(), gnu.replace("GNU General", "GNU Lesser General").replace(", version", "; see version"),
        "under the license of the work", (gnu + ". ") * 3000, "x " * 300_000 + gnu, "licensed under " * 100_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as notices")
    found = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert [found[k].n_notices for k in range(len(texts))] == [0, 0, 0, 1, 1, 0, 3000, 1, 0]
    assert (found[3].notices[0].start, found[3].notices[0].end, found[3].notices[0].coverage) == (2, 2 + len(gnu), 1.0)
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_band_matches_the_whole_table():
    template, words = "a b c d e f".split(), "x a b y c d z f".split()
    assert licences.align(template, words, 1) == (5, 1, 7)
    assert licences.align(template, [], 0)[0] == 0


def test_close_relatives_are_told_apart():
    index = licences.Index(licences.TEMPLATES)
    for name, text in licences.TEMPLATES:
        assert [n for _, _, n, _ in index.find(f"Please note. {text}. Thank you.", licences.COVERAGE)] == [name]
    lesser = "This work is licensed under the GNU Lesser General Public License, version 3"
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    )
    assert [n for _, _, n, _ in index.find(lesser, licences.COVERAGE)] == ["LGPL-3.0"]
    assert [n for _, _, n, _ in index.find(header, licences.COVERAGE)] == ["GPL-2.0-or-later"]


def changed(words, rng, share):
    """Words of which some are replaced or missing, with text added now and then."""
    out = []
    for k, word in enumerate(words):
        if rng.random() >= share:
            out.append("other" if rng.random() < share else word)
        if k % 400 == 399:
            out += ["added"] * 30
    return out


def most_in_order(a, b):
    """The most words of ``a`` found in order in ``b``, from the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for k, y in enumerate(b):
            row.append(max(row[k], before[k + 1], before[k] + (x == y)))
    return row[-1]


def test_whole_licences():
    rng = random.Random(7)
    known = licences.known_templates()
    index = licences.Index(known)
    for name, text in known[len(licences.TEMPLATES) :]:
        [(start, end, found, share)] = index.find(f"# {text} #", licences.COVERAGE)
        assert (found, share) == (name, 1.0) and end - start > 0.95 * len(text.strip())
        words = changed(text.split(), rng, 0.04)
        [(_, _, found, share)] = index.find(" ".join(words), licences.COVERAGE)
        assert found == name and licences.COVERAGE <= share < 1
    twice = index.find(f"{text} and again {text}", licences.COVERAGE)
    assert [(n, c) for _, _, n, c in twice] == [(name, 1.0)] * 2
    half = text[: len(text) // 2]
    assert name not in [n for _, _, n, _ in index.find(half, licences.COVERAGE)]


def test_changed_words_match_the_full_table():
    rng = random.Random(8)
    for name, text in licences.TEMPLATES:
        template = licences.word_spans(text)[0]
        words = changed(template, rng, 0.05)
        assert licences.align(template, words, 0)[0] == most_in_order(template, words), name


def test_any_templates(spark):
    docs = spark.createDataFrame([(1, "All of this may be used by anybody."), (1, "all of this")], "doc_id long, text string")
    found = licences.find_licences(docs, (("own", "may be used by anybody"),)).collect()
    assert sorted((r.doc_id, [n.licence for n in r.notices]) for r in found) == [(1, []), (1, ["own"])]
