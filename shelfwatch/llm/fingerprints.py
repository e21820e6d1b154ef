"""Fingerprints of texts that stay alike when a text is changed a little.

A fingerprint counts triplets of bytes, hashed into 256 buckets, and keeps for
each bucket only the quartile its count falls into, and before them the text's
length on a logarithmic scale. Two fingerprints are compared by how far the
quartiles of their buckets lie apart. Each is 130 hexadecimal digits long
whatever the text, so that texts can be compared without reading them again.

A null text counts as an empty one. Equal texts have equal fingerprints; other
columns, repeated rows and empty tables need no care, since each row stands for
itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.tables import BATCH_ROWS
from shelfwatch.llm.tokens import mix, text_slices

BUCKETS = 256
SECOND, THIRD = 2, 5  # where a triplet's other bytes stand after its first one
LENGTH_STEPS = 8  # for each doubling of the length
UNRELATED = 1.25  # mean distance of two independent quartiles
LENGTH_WEIGHT = 0.1  # for each doubling, up to five of them
SIZE = 1 + BUCKETS // 4  # in bytes


def _table(seed: int) -> np.ndarray:
    """A scrambled byte for each byte; 0 stands for what lies behind the end of a text."""
    values = (mix(np.arange(256, dtype=np.uint64) + np.uint64(seed << 32)) >> np.uint64(40)).astype(np.uint8)
    values[0] = 0
    return values


_TABLES = [_table(seed) for seed in (1, 2, 3)]


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many triplets of each row fall into each bucket; one triplet begins at every byte."""
    hashed = _TABLES[0][data]
    hashed[:-SECOND] += _TABLES[1][data[SECOND:]]
    hashed[:-THIRD] += _TABLES[2][data[THIRD:]]
    starts, ends = offsets[:-1], offsets[1:]
    for back in range(1, THIRD + 1):
        at = ends[ends - back >= starts] - back
        hashed[at] = _TABLES[0][data[at]]
        if back > SECOND:
            hashed[at] += _TABLES[1][data[at + SECOND]]
    rows = np.repeat(np.arange(len(starts), dtype=np.int64) * BUCKETS, np.diff(offsets))
    return np.bincount(rows + hashed, minlength=len(starts) * BUCKETS).reshape(-1, BUCKETS)


def digests(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text as a row of bytes."""
    out = np.zeros((len(texts), SIZE), np.uint8)
    for row, data, offsets in text_slices(texts):
        counts = _counts(data, offsets)
        ranked = np.sort(counts, axis=1)
        quartile = sum((counts > ranked[:, [BUCKETS * k // 4 - 1]]).astype(np.uint8) for k in (1, 2, 3))
        packed = quartile.reshape(len(counts), -1, 4) @ np.array([64, 16, 4, 1], np.uint8)
        length = np.minimum(255, np.rint(LENGTH_STEPS * np.log2(1.0 + np.diff(offsets))))
        out[row : row + len(counts)] = np.column_stack([length.astype(np.uint8), packed])
    return out


def _bytes(fingerprints: pa.Array) -> np.ndarray:
    joined = "".join(fingerprints.to_pylist())
    return np.frombuffer(bytes.fromhex(joined), np.uint8).reshape(-1, SIZE)


def similarity(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """From 0 for unrelated texts to 1 for equal fingerprints."""
    apart = np.zeros(len(one))
    for shift in (0, 2, 4, 6):
        a, b = ((x[:, 1:] >> shift & 3).astype(np.int8) for x in (one, other))
        apart += np.abs(a - b).sum(axis=1)
    doublings = np.abs(one[:, 0].astype(np.int32) - other[:, 0]) / LENGTH_STEPS
    return np.maximum(0.0, 1 - apart / BUCKETS / UNRELATED - LENGTH_WEIGHT * np.minimum(doublings, 5))


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes().hex() for row in digests(texts)], pa.string())

    return rows.withColumn(name, fingerprint(F.coalesce(F.col(text).cast("string"), F.lit(""))))


def likeness(one: Column, other: Column) -> Column:
    """How alike the texts behind two fingerprints are, from 0 to 1; NULL if one is missing."""

    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(similarity(_bytes(a), _bytes(b)), pa.float64())

    missing = F.lit("00" * SIZE)
    return F.when(one.isNotNull() & other.isNotNull(), compared(F.coalesce(one, missing), F.coalesce(other, missing)))
