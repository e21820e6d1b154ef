"""The stages from documents to token ids, on made-up tables."""

import uuid

import corpus_pipeline
import pytest

ITEM = " ".join(f"item{k}" for k in range(20))
TEXT = " ".join(f"word{k}" for k in range(100))
KEY = "AKIA" + "Z7Q2M4X8" * 2  # made up for the test


def stored(spark, scratch_dir, documents, labels, benchmark):
    folder = f"{scratch_dir}/tables-{uuid.uuid4().hex}"
    for name, table in (("documents", documents), ("labels", labels), ("benchmark", benchmark)):
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def tables(spark):
    texts = [
        (1, TEXT), (2, TEXT + " end"), (3, TEXT), (4, f"see {ITEM} here"), (5, f"my key is {KEY} keep it"),
        (6, None), (7, ""), (8, "short"), (8, "short"), (None, "nameless text"), (9, "long " * 200_000),
    ]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or ""), "x") for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long, kept string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    return docs, labels, spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string")


def test_each_stage_takes_effect(spark, scratch_dir, tables):
    folder = stored(spark, scratch_dir, *tables)
    found = corpus_pipeline.run(spark, folder).collect()
    ids = sorted((r.doc_id for r in found), key=str)
    assert set(ids) == {1, 5, 6, 7, 8, 9, None} and ids.count(1) == 1


def test_stages_keep_the_columns(spark, scratch_dir, tables):
    folder = stored(spark, scratch_dir, *tables)
    docs = tables[0]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == tables[0].columns
    left = {r.doc_id: r for r in docs.collect()}
    assert KEY not in left[5].text and left[5].text.startswith("my key is") and left[5].n_chars == len(left[5].text)
    assert left[1].text == TEXT and left[6].text is None and left[7].text == ""


def test_empty_tables(spark, scratch_dir, tables):
    folder = stored(spark, scratch_dir, *(t.limit(0) for t in tables))
    assert corpus_pipeline.run(spark, folder).count() == 0
