"""Quality scores by accuracy on documents whose labels were held out."""

import zlib

from shelfwatch.llm import quality, tables
from tests.conftest import tables_dir


def test_held_out_accuracy(spark):
    docs, labels = (tables.read(spark, tables_dir("sf0.1"), t) for t in ("documents", "labels"))
    truth = {r.doc_id: r.quality for r in labels.collect()}
    found = quality.score_documents(docs, labels).collect()
    assert len(found) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    assert all(r.predicted == (r.score >= 0.7) for r in found)
    tested = [(r.predicted, truth[r.doc_id]) for r in found if r.held_out and r.doc_id in truth]
    assert sum(p == 1 for p, y in tested if y == 1) >= 0.98 * sum(y == 1 for _, y in tested)
    assert sum(p == 0 for p, y in tested if y == 0) >= 0.95 * sum(y == 0 for _, y in tested)


def test_odd_rows(spark):
    good, bad = "the cat sat on the mat and slept. " * 9, "$$$ BUY!!! %%% NOW!!! ### " * 9
    rows = [(k, good + str(k) if k % 2 else bad + str(k), "x") for k in range(60)] + [(60, None, None), (61, "", "x"), (62, good * 9000, "x"), (None, bad, "x"), (1, good, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(60, 1), (61, None), (None, 0), (1, 1)], "doc_id long, quality int")
    found = quality.score_documents(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == r.doc_id % 2 for r in found if r.doc_id is not None and r.doc_id < 60)
    assert quality.score_documents(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality.score_documents(docs, labels.where("quality = 1")).collect()} == {1.0}
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {1, 3, 5, None}
