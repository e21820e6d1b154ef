"""Fingerprints against counting triplets one by one, and how they follow small changes."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfwatch.llm import fingerprints


def _slow(text):
    """The same fingerprint, one triplet at a time."""
    data = text.encode() + bytes(fingerprints.THIRD)
    tables = [t.tolist() for t in fingerprints._TABLES]
    counts = [0] * 256
    for at in range(len(data) - fingerprints.THIRD):
        triplet = data[at], data[at + fingerprints.SECOND], data[at + fingerprints.THIRD]
        counts[sum(table[byte] for table, byte in zip(tables, triplet)) % 256] += 1
    ranked = sorted(counts)
    quartiles = [sum(c > ranked[k] for k in (63, 127, 191)) for c in counts]
    packed = [sum(q << shift for q, shift in zip(quartiles[k : k + 4], (6, 4, 2, 0))) for k in range(0, 256, 4)]
    return bytes([min(255, round(8 * math.log2(1 + len(text.encode()))))] + packed).hex()


def _texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijé保 ", k=rng.randrange(1, 9))) for _ in range(300)]
    return ["", "a", "ab", "abc", "abcdef", "é", "\x00\x00", "a" * 5000, *(" ".join(rng.choices(words, k=k)) for k in (1, 5, 40, 400, 60000))]


def test_fingerprints_equal_counting_one_by_one(spark):
    texts = _texts()
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts + [None] + texts)], "k int, text string")
    found = {r.k: r.fingerprint for r in fingerprints.with_fingerprint(rows).collect()}
    assert [found[k] for k in range(len(found))] == [_slow(t or "") for t in texts + [None] + texts]


def test_likeness_falls_with_the_share_that_changes():
    texts = _texts()
    text, other = texts[-2], texts[-1][: len(texts[-2])]
    changed = [text[: len(text) - cut] + other[:cut] for cut in (0, 20, len(text) // 4, len(text) // 2, len(text))]
    made = fingerprints.digests(pa.array([text, *changed]))
    scores = fingerprints.similarity(np.repeat(made[:1], len(changed), axis=0), made[1:])
    assert scores[0] == 1 and (np.diff(scores) < 0).all() and scores[-1] >= 0


def test_likeness_of_columns_and_clashing_names(spark):
    rows = spark.createDataFrame([("a b c d", "x", "f"), (None, "", "f"), (_texts()[-2], "", None)], "text string, k string, fingerprint string")
    made = fingerprints.with_fingerprint(fingerprints.with_fingerprint(rows), "k", "other")
    assert made.columns == ["text", "k", "fingerprint", "other"]
    score = fingerprints.likeness(F.col("fingerprint"), F.col("other"))
    found = made.select(score.alias("near"), fingerprints.likeness(F.lit(None).cast("string"), F.col("other")).alias("none")).collect()
    assert found[1].near == 1 and 0 <= found[2].near < 0.2 and all(r.none is None for r in found)
    assert fingerprints.with_fingerprint(rows.limit(0)).count() == 0
