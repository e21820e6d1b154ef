"""Language identification by accuracy on held-out documents, and decoding by redundancy."""

import zlib

import numpy as np

from shelfwatch.llm import languages, tables
from tests.conftest import tables_dir


def test_held_out_accuracy(spark):
    docs = tables.read(spark, tables_dir("sf0.1"), "documents")
    truth = {r.doc_id: r.lang for r in docs.select("doc_id", "lang").collect()}
    found = languages.identify(docs).collect()
    assert len(found) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    tested = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out]
    assert sum(tested) >= 0.99 * len(tested)


def test_odd_rows(spark):
    rows = [(k, ("the cat sat there" if k % 2 else "le chat était là") + " x" * (k % 3), "en" if k % 2 else "fr") for k in range(40)]
    rows += [(40, None, "en"), (41, "", "fr"), (42, "123 !?", None), (45, "½ ² Ⅷ ①", "en"), (43, "é", None), (44, "the cat " * 200_000, None), (None, "the cat", "en"), (1, "le chat", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as score")
    found = [(r.doc_id, r.lang_pred, r.score) for r in languages.identify(docs).collect()]
    assert len(found) == len(rows)
    by_id = {k: (lang, score) for k, lang, score in found}
    assert by_id[40] == by_id[41] == by_id[42] == by_id[45] == ("und", 0.0)
    assert by_id[44][0] == "en" and by_id[43][0] in ("en", "fr")
    assert all(by_id[k][0] == ("en" if k % 2 else "fr") for k in range(2, 40))
    assert {r.lang_pred for r in languages.identify(docs.where("lang = 'en'")).collect()} == {"en", "und"}
    assert languages.identify(docs.limit(0)).count() == 0


def test_codewords_are_far_apart():
    for k in (2, 3, 4, 6, 7, 30):
        code = languages.codewords(k)
        apart = (code.shape[1] - code @ code.T) / 2 + 1000 * np.eye(k)
        assert apart.min() >= code.shape[1] / 4
