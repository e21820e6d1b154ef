"""Find licence notices and whole licences in texts: winnowed fingerprints, then banded alignment.

Templates, the short notices below and the licence texts in ``licence_texts``, are reduced to fingerprints: every run of three
words is hashed, and of each four runs in a row the smallest hash is kept. An
inverted index leads from a fingerprint to the places where templates hold it.
A text's fingerprints that meet the index give candidates, each a template and
the shift between its words and the text's. Around that shift, a band of the
alignment table between template and text is filled in, so words may be changed,
added or missing. A candidate is reported if its matched words cover enough of
the template.

A whole licence is cut into sections, which are looked up and aligned on their own,
so text may be added between them. Sections found in order count as one match.
As common phrases occur in every long text, a section is only aligned where
several of its fingerprints meet the index.

Winnowing keeps a fingerprint of every shared stretch of six words. Templates of
fewer than six words keep all their runs, and so do texts when they are looked
up, so short notices are found as well. Words are letters, digits and non-ASCII
characters with A-Z lower-cased. A null text has no notices. Each row stands for itself, so
repeated rows get equal notices, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import tables

RUN, WINDOW = 3, 4
BAND = 8
COVERAGE = 0.8
SECTION = 75  # words; templates of up to twice as many are one section
MET = 1 / 8  # the share of a section's fingerprints that must meet the index

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_GNU = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
)
# Notices by licence identifier, as projects and works print them. Of close relatives, the better covered one is reported.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("BSD-2-Clause", _BSD),
    (
        "BSD-3-Clause",
        _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("GPL-2.0-or-later", _GNU.format("program", "General", "2")),
    ("GPL-3.0-or-later", _GNU.format("program", "General", "3")),
    ("LGPL-2.1-or-later", _GNU.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0-or-later", _GNU.format("library", "Lesser General", "3")),
    ("AGPL-3.0-or-later", _GNU.format("program", "Affero General", "3")),
)


@cache
def known_templates() -> tuple[tuple[str, str], ...]:
    """The notices and the whole licence texts, by licence identifier."""
    texts = sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return TEMPLATES + tuple((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in texts)


_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def word_spans(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    found = [(m[0].lower(), m.span()) for m in _WORD.finditer(text)]
    return [w for w, _ in found], [s for _, s in found]


def runs(words: list[str]) -> list[int]:
    """A hash of every run of words; of all words where they are fewer."""
    return [xxhash.xxh3_64_intdigest(" ".join(words[k : k + RUN])) for k in range(max(1, len(words) - RUN + 1))] if words else []


def winnow(hashes: list[int]) -> dict[int, int]:
    """The place and hash of the smallest of every WINDOW hashes in a row, the last one in a tie."""
    if len(hashes) < WINDOW:
        return dict(enumerate(hashes))
    kept = {}
    for k in range(len(hashes) - WINDOW + 1):
        place = min(range(k, k + WINDOW), key=lambda p: (hashes[p], -p))
        kept[place] = hashes[place]
    return kept


def align(template: list[str], words: list[str], shift: int) -> tuple[int, int, int]:
    """The most template words matched in order near ``shift``, and the first and last word of the match."""
    none = (0, -1, 0)
    best: dict[int, tuple[int, int, int]] = {}  # by the text's word: matches so far, their start, minus their end
    for k, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        left = none
        low = max(0, k + shift - BAND)
        for at in range(low, min(len(words), k + shift + BAND + 1)):
            found = max(left, best.get(at, none))
            if words[at] == word:
                before = best.get(at - 1, none)
                start = before[1] if before[0] else at
                found = max(found, (before[0] + 1, start, -at))
            row[at] = left = found
        best = row
    matched, start, end = max(best.values(), default=none)
    return matched, start, -end


def sections(words: list[str]) -> list[list[str]]:
    """``words`` in pieces of SECTION or more; up to twice as many are one piece."""
    n = max(1, len(words) // SECTION) if len(words) > 2 * SECTION else 1
    return [words[k * len(words) // n : (k + 1) * len(words) // n] for k in range(n)]


def clusters(shifts: list[int], fewest: int) -> Iterator[int]:
    """The middle of each run of at least ``fewest`` shifts that one band covers."""
    shifts, k = sorted(shifts), 0
    while k + fewest <= len(shifts):
        if shifts[k + fewest - 1] - shifts[k] > BAND:
            k += 1
            continue
        end = k + fewest
        while end < len(shifts) and shifts[end] - shifts[k] <= BAND:
            end += 1
        yield shifts[(k + end) // 2]
        k = end


class Index:
    """Winnowed fingerprints of templates, by hash."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        self.sizes: list[int] = []
        self.sections: list[tuple[int, int, list[str], int]] = []  # template, place in it, words, fewest fingerprints
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.firsts: set[str] = set()
        for template, (_, text) in enumerate(templates):
            words = word_spans(text)[0]
            self.sizes.append(len(words))
            for part, piece in enumerate(sections(words)):
                kept = winnow(runs(piece))
                for place, value in kept.items():
                    self.places[value].append((len(self.sections), place))
                    self.firsts.add(piece[place])
                fewest = int(len(kept) * MET) if len(piece) >= SECTION else 1
                self.sections.append((template, part, piece, fewest))

    def _matches(self, words: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Template, first and last word, section and matched words of each aligned section."""
        shifts: dict[int, set[tuple[int, int]]] = defaultdict(set)
        for at, word in enumerate(words):
            if word in self.firsts:
                value = xxhash.xxh3_64_intdigest(" ".join(words[at : at + RUN]))
                for number, place in self.places.get(value, ()):
                    shifts[number].add((at - place, place))
        for number, met in shifts.items():
            template, part, piece, fewest = self.sections[number]
            if fewest > 1:
                near = clusters([shift for shift, _ in met], fewest)
            else:  # shifts in a row are the same match, seen from its next fingerprint
                near = {shift for shift, _ in met}
                near = [shift for shift in sorted(near) if shift - 1 not in near]
            for shift in near:
                matched, start, end = align(piece, words, shift)
                if 2 * matched >= len(piece):
                    yield template, start, end, part, matched

    def _joined(self, words: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """Template, first and last word, and matched words of the best series of sections up to each one.

        Sections follow each other in order. A series takes at most twice the template's words.
        """
        best: dict[int, dict[int, tuple[int, int, int]]] = defaultdict(dict)  # by section: matched words, first, last
        for template, start, end, part, matched in sorted(self._matches(words)):
            series, longest = best[template], 2 * self.sizes[template]
            before = (old for p, old in series.items() if p < part and old[2] < start + BAND and end - old[1] < longest)
            most, first, _ = max(before, default=(0, start, 0))
            found = (most + matched, first, end)
            old = series.get(part, (0, 0, 0))
            if found >= old or end - old[1] >= longest:
                series[part] = found
            yield template, first, end, most + matched

    def find(self, text: str, coverage: float) -> list[tuple[int, int, str, float]]:
        """Start, end, licence and coverage of each notice, without those that a better one overlaps."""
        words, spans = word_spans(text)
        found = []
        for template, start, end, matched in self._joined(words):
            if matched >= coverage * self.sizes[template]:
                found.append((matched, matched / self.sizes[template], spans[start][0], spans[end][1], self.names[template]))
        kept: list[tuple[int, int, str, float]] = []
        for _, share, start, end, name in sorted(found, key=lambda f: (-f[0] * f[1], f[2:])):
            at = bisect_left(kept, (start, end))
            if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                kept.insert(at, (start, end, name, share))
        return kept


def find_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """doc_id, n_notices and notices (licence, coverage, start and end in code points) for every row of ``docs``.

    ``templates`` are pairs of a licence identifier and a text, by default all known ones.
    """
    fields = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
    sent = docs.sparkSession.sparkContext.broadcast(Index(templates or known_templates()))

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [sent.value.find(t.as_py() or "", coverage) for t in batch.column("text")]
        notices = [[{"licence": n, "coverage": c, "start": a, "end": b} for a, b, n, c in f] for f in found]
        counts = pa.array([len(f) for f in found], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, pa.array(notices, fields)], ["doc_id", "n_notices", "notices"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, n_notices long, notices array<struct<licence:string,coverage:double,start:long,end:long>>"
    return tables.map_batches(docs, step, schema)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licences(tables.read(spark, tables_dir, "documents"))
