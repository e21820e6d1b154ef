"""Words and word n-grams of whole texts as 64-bit hashes, many texts at a time.

A word is a maximal run of bytes other than ASCII white space (space and the
controls 9 to 13), with A-Z lower-cased and every other byte kept. Texts are
read straight from Arrow's buffers in slices of bounded size, so that the
working arrays stay small however many rows a batch holds; a text longer than
a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_U = np.uint64
_WORD_BASE, _GRAM_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> _U(30))
    values *= _U(0xBF58476D1CE4E5B9)
    values ^= values >> _U(27)
    values *= _U(0x94D049BB133111EB)
    values ^= values >> _U(31)
    return values


def _letters() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += _U(32)
    return mix(codes + _U(0x1F83D9ABFB41BD6B))


_LETTER = _letters()


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_WORD_BASE, SLICE_BYTES + 1)
_INVERSES = _powers(pow(_WORD_BASE, -1, 1 << 64), SLICE_BYTES + 1)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary array into runs of rows of about ``size`` bytes.

    Yields the first row, the joined bytes, and the offset of each row's text
    in them (one more than there are rows). A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slice; also give each row's first word's index, and the number of words at the end."""
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = inside[rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverses = _POWERS, _INVERSES
    if len(data) >= len(powers):
        powers = _powers(_WORD_BASE, len(data) + 1)
        inverses = _powers(pow(_WORD_BASE, -1, 1 << 64), len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` consecutive words; the result is shorter by ``size - 1``."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k, power in enumerate(_powers(_GRAM_BASE, size)[1:], 1):
        total += words[k : k + n] * power
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct word shingles of each row; all words as one shingle where there are fewer than ``size``."""
    words, at = word_hashes(data, offsets)
    grams = gram_hashes(words, size)
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        if end - start >= size:
            yield np.unique(grams[start : end - size + 1])
        else:
            yield gram_hashes(words[start:end], max(1, end - start))
