"""Text quality from how well two compression dictionaries fit a text.

One zstandard dictionary is built from good texts and one from bad texts. A
text resembles the side whose dictionary makes it smaller. Texts are compressed
in pieces, so that the dictionaries matter as much at a long text's end as at
its start. The size difference, relative to the smaller size, goes into a
logistic model together with the text's compressibility, which gives away
endless repetition; its weights are fitted on examples that the dictionaries
have not seen, at the labels' own frequencies, so that a score is a probability.

Fitting uses at most ``per_label`` examples of each label, chosen by a hash of
their ids: half for the dictionaries, from a few excerpts each, and half for the
weights, whole. Every text is then scored whole. A null text is scored as an
empty one. Without examples of both labels nothing can be told apart, and every
document scores 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.session import materialise

PER_LABEL = 4000
GOOD = 0.7
FOLDS, HELD_OUT = 4, 2

_DICTIONARY_BYTES = 1 << 17
_EXCERPTS, _EXCERPT = 8, 500
_PIECE, _LEVEL = 4096, 3


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    kind = zstandard.DICT_TYPE_AUTO if dictionary[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=kind)
    data.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=_LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)


def dictionary_from(excerpts: list[bytes]) -> bytes:
    """A trained dictionary; the excerpts themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, excerpts).as_bytes()
    except zstandard.ZstdError:
        return (b"\n".join(excerpts) or b"\n").ljust(8)[-_DICTIONARY_BYTES:]


def features(text: str | None, dictionaries: tuple[bytes, bytes]) -> list[float]:
    """What the sizes under the bad and the good dictionary say about a text."""
    data = (text or "").encode()
    pieces = [data[k : k + _PIECE] for k in range(0, max(1, len(data)), _PIECE)]
    bad, good = (sum(len(_compressor(d).compress(p)) for p in pieces) for d in dictionaries)
    difference = (bad - good) / min(bad, good)
    ratio = np.log(min(bad, good) / max(1, len(data)))
    return [difference, ratio, ratio * ratio, difference * ratio, np.log(max(1, len(data)))]


def fit_weights(rows: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """Logistic weights over the features and a constant, with good examples counting as ``share`` of all."""
    middle, spread = rows.mean(0), rows.std(0) + 1e-9
    x = np.column_stack([np.ones(len(rows)), (rows - middle) / spread])
    counts = np.where(labels == 1, share / max(1, (labels == 1).sum()), (1 - share) / max(1, (labels == 0).sum())) * len(rows)
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [0.1] * rows.shape[1])
    for _ in range(100):
        p = _logistic(x @ weights)
        slope = x.T @ (counts * (p - labels)) + ridge @ weights
        step = np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + ridge, slope)
        weights -= step * min(1.0, 2 / np.abs(step).max()) if np.abs(step).max() else step
        if np.abs(step).max() < 1e-7:
            break
    slopes = weights[1:] / spread
    return np.append(weights[0] - slopes @ middle, slopes)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _measured(docs: DataFrame, dictionaries: tuple[bytes, bytes]) -> DataFrame:
    """doc_id, label and the features of each text."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [features(t.as_py(), dictionaries) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["label", "features"])

    return tables.map_batches(docs.select("label", "text"), step, "label int, features array<double>")


def train(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> tuple[tuple[bytes, bytes], np.ndarray] | None:
    """Dictionaries and weights from ``labels`` (doc_id, label) and their texts; None without both labels."""
    labels = labels.where("label in (0, 1) and doc_id is not null").join(docs.select("doc_id"), "doc_id", "left_semi")
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("label") == k).orderBy(order, "doc_id").limit(per_label) for k in (0, 1)]
    # Bounded by per_label, so it is sent to all executors.
    chosen = F.broadcast(materialise(chosen[0].unionByName(chosen[1]).select("doc_id", "label", (order % 2 == 0).alias("shown")), "examples"))
    examples = materialise(docs.select("doc_id", "text").join(chosen, "doc_id").where("text is not null"), "example-texts")
    at = F.transform(F.sequence(F.lit(0), F.lit(_EXCERPTS - 1)), lambda k: F.substring("text", (k * F.length("text") / _EXCERPTS + 1).cast("int"), F.lit(_EXCERPT)))
    excerpts = examples.where("shown").select("label", F.array_distinct(at).alias("parts")).collect()
    dictionaries = tuple(dictionary_from([p.encode() for r in excerpts if r.label == k for p in r.parts if p]) for k in (0, 1))
    rows = _measured(examples.where("not shown"), dictionaries).collect()
    if len({r.label for r in rows}) < 2:  # very few examples: fit on those of the dictionaries too
        rows = _measured(examples, dictionaries).collect()
    if len({r.label for r in rows}) < 2:
        return None
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    return dictionaries, fit_weights(x, y, counts[1] / (counts[0] + counts[1]))


def score(docs: DataFrame, model: tuple[tuple[bytes, bytes], np.ndarray] | None) -> DataFrame:
    """doc_id and score for every row of ``docs``."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if model is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        dictionaries, weights = sent.value
        x = np.array([features(t.as_py(), dictionaries) for t in batch.column("text")])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_logistic(weights[0] + x @ weights[1:]))], ["doc_id", "score"])

    return tables.map_batches(docs, step, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) for every row of ``docs``.

    ``labels`` holds doc_id and quality; labels of held-out documents are not learned from.
    """
    known = labels.where(~held_out()).select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
    scored = score(docs, train(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), known, per_label))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to be bad; all columns and other rows stay."""
    bad = score_documents(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(tables.small_side(materialise(bad, "rejected"), 16), "doc_id", "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_documents(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
