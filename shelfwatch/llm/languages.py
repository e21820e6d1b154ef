"""Language of a text by error-correcting output codes.

Every learned language gets a codeword. For each bit of the codewords, a binary
classifier tells the languages with a 1 from those with a 0 by the log-odds of
letter trigrams, averaged over the text. The codeword with the least loss wins,
where each bit's loss counts as much for a language as that bit is expected to
help it. A wrong bit or two is outvoted. The score is the winner's share among
all codewords, and a text is ambiguous if the runner-up comes close.

Trigrams are counted over all training texts, of which only the trigram counts
of each language reach the driver. Bytes are read with A-Z lower-cased and every
other ASCII character but letters as a space.

A null text, or one without a letter, is ``und`` with score 0, as is every text
if no language could be learned. With a single learned language all other texts
get it with score 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import tables
from shelfwatch.llm.tokens import text_slices

UNKNOWN = "und"
GRAMS = 1 << 14
FOLDS, HELD_OUT = 5, 0
AMBIGUOUS = 0.6  # scores below this are ambiguous
SHARPNESS = 6.0

_BYTE = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)], np.uint32)


def trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A trigram number below GRAMS around each byte; 0 where there is only space."""
    middle = _BYTE[data]
    before, after = np.full(len(middle), 32, np.uint32), np.full(len(middle), 32, np.uint32)
    before[1:], after[:-1] = middle[:-1], middle[1:]
    starts, ends = offsets[:-1][np.diff(offsets) > 0], offsets[1:][np.diff(offsets) > 0]
    before[starts], after[ends - 1] = 32, 32
    joined = (before << np.uint32(16)) | (middle << np.uint32(8)) | after
    numbers = 1 + ((joined * np.uint32(2654435769)) >> np.uint32(8)) % np.uint32(GRAMS - 1)
    numbers[joined == 0x202020] = 0
    return numbers


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 for each language: every split for up to six, else the most distant of seeded random codes."""
    if languages <= 6:
        splits = [s for s in product((1, -1), repeat=languages) if s[:1] == (1,) and -1 in s]
        return np.array(splits, float).reshape(len(splits), languages).T
    bits, best = int(np.ceil(10 * np.log2(languages))), (-1, np.empty(0))
    for seed in range(50):
        code = np.random.default_rng(seed).choice([-1.0, 1.0], (languages, bits))
        apart = (bits - code @ code.T) / 2 + bits * np.eye(languages)
        useful = (np.abs(code.sum(0)) < languages).all()
        if useful and apart.min() > best[0]:
            best = (apart.min(), code)
    return best[1]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of each language over all texts of a task."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column("lang").to_pylist()
        for row, data, offsets in text_slices(batch.column("text")):
            numbers = trigrams(data, offsets)
            for k, (start, end) in enumerate(zip(offsets[:-1], offsets[1:]), row):
                if end > start:
                    total = totals.setdefault(names[k], np.zeros(GRAMS, np.int64))
                    total += np.bincount(numbers[start:end], minlength=GRAMS)
    for name, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(used)), pa.array(used), pa.array(total[used])], ["lang", "gram", "n"])


class Model:
    """Bit classifiers and codewords learned from trigram counts by language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        self.code = codewords(len(self.names))
        if len(self.names) < 2:
            return
        table = np.array([counts[n] for n in self.names], float) + 0.5
        table[:, 0] = 1
        shares = table / table.sum(1, keepdims=True)
        ones, zeros = (np.array([shares[bit == side].mean(0) for bit in self.code.T]) for side in (1, -1))
        self.odds = np.log(ones / zeros)  # bit x trigram
        self.odds[:, 0] = 0
        # What a bit is expected to say in favour of each language.
        helps = np.maximum(self.code * (shares @ self.odds.T), 1e-9)
        self.weights = helps / helps.sum(1, keepdims=True)
        self.scale = SHARPNESS / np.abs(shares @ self.odds.T).mean()

    def decode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the best language and its score for each text of a slice."""
        numbers, rows = trigrams(data, offsets), len(offsets) - 1
        full = np.flatnonzero(np.diff(offsets))
        margins = np.zeros((rows, self.code.shape[1]))
        if len(full):
            seen = np.maximum(np.add.reduceat((numbers > 0).astype(np.int64), offsets[full]), 1)
            for bit, odds in enumerate(self.odds):
                margins[full, bit] = np.add.reduceat(odds[numbers], offsets[full]) / seen
        loss = np.log1p(np.exp(np.clip(-self.code * margins[:, None, :] * self.scale, -50, 50)))
        loss = (loss * self.weights).sum(2)
        share = np.exp(loss.min(1, keepdims=True) - loss)
        share /= share.sum(1, keepdims=True)
        return share.argmax(1), share.max(1)


def train(docs: DataFrame) -> Model:
    """Learn from every row of ``docs`` (text, lang) with a text and a language."""
    known = docs.where("text is not null and lang is not null").select("text", "lang")
    rows = tables.map_all(known, _counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for r in rows.toLocalIterator():
        counts.setdefault(r.lang, np.zeros(GRAMS, np.int64))[r.gram] = r.n
    return Model(counts)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and ambiguous for every row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        model, texts = sent.value, batch.column("text")
        for row, data, offsets in text_slices(texts):
            rows = len(offsets) - 1
            # Fractions, superscripts and other numerals are no letters.
            lettered = pc.match_substring_regex(pc.fill_null(texts.slice(row, rows), ""), r"\p{L}").to_numpy(zero_copy_only=False).copy()
            best, score = (np.zeros(rows, int), np.ones(rows)) if len(model.names) < 2 else model.decode(data, offsets)
            lettered &= bool(model.names)
            names = np.array([*model.names, UNKNOWN], object)[np.where(lettered, best, -1)]
            score = np.where(lettered, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, rows), pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)],
                ["doc_id", "lang_pred", "score", "ambiguous"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return tables.map_batches(docs, step, "doc_id long, lang_pred string, score double, ambiguous boolean")


def identify(docs: DataFrame) -> DataFrame:
    """Languages of all ``docs`` (doc_id, text, lang), learned from those that aren't held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))
    found = predict(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify(tables.read(spark, tables_dir, "documents"))
