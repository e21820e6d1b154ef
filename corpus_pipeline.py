"""Turn a table of documents into token ids for training, stage by stage.

Each stage is a function of the session, the documents that its predecessor
kept, and the folder with the other tables (``labels``, ``benchmark``). All but
the last return documents with their columns unchanged:

1. ``quality`` drops documents that the quality classifier rejects.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``decontamination`` drops documents that repeat benchmark items.
4. ``secrets`` replaces credentials in the texts.
5. ``pieces`` encodes the texts.

Every stage's result is stored and read again, so a lost executor never costs
more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import benchmark_passages, near_duplicates, pieces, quality, secret_scan, tables
from shelfwatch.session import materialise


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't rejected for their quality."""
    return quality.good_documents(docs, tables.read(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't contaminated with benchmark items."""
    return benchmark_passages.without_passages(docs, tables.read(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each credential and the length of the new text."""
    docs = secret_scan.without_secrets(docs)
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode(docs, pieces.model_bytes(spark))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = tables.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
