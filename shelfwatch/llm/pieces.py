"""SentencePiece models run by the tokenizers library.

A model file is parsed and its parts are rebuilt: the normaliser, the marker
``▁`` for spaces, the unigram scores or the merges, and the fallback to bytes.
Texts are encoded in batches by the library's own threads.

In most BPE models no piece holds a marker after another character, so no piece
crosses from one word into the next. Texts are then cut there, each different word
is encoded once, and a document's ids are gathered from those of its words. When a
word is first seen, its ids are compared with those of the sentencepiece library.
Unigram models, whose best split of a word can depend on the text around it, and
models with a normaliser are run and compared on whole texts.

For every document, ``verified`` tells whether both libraries gave the same ids;
where they differ, the ids are those of the original. ``restored`` tells whether
the ids decode to the normalised text again.

A null text has null ids; an empty one has none. Marker characters in a text
come back as spaces, as with the original library. Repeated rows and clashing
columns don't matter, since each row stands for itself, and an empty table gives
an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from shelfwatch.llm import tables
from shelfwatch.llm.tokens import mix, text_slices

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
REMEMBERED = 1_000_000  # words whose ids a worker keeps
SLICE_BYTES = 1 << 20
JOINED = 100  # new words encoded together

_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _BYTE_PIECE = 1, 4, 6
_BYTE = mix(np.arange(256, dtype=np.uint64) + np.uint64(0xB17E))


def model_bytes(spark: SparkSession, path: str | None = None) -> bytes:
    """The model file at ``path``, read by Spark; by default the one in the folder that TOKENIZER_DIR names."""
    path = path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one stretch after another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _word_keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word; the words cover all of ``data``."""
    powers = np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mix(np.add.reduceat(_BYTE[data] * powers[_places(np.zeros_like(starts), sizes)], starts))


class Pieces:
    """Encodes and decodes texts as the sentencepiece model in ``data`` does."""

    def __init__(self, data: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(data)
        trainer, normal = spec.trainer_spec, spec.normalizer_spec
        if trainer.model_type not in (_UNIGRAM, _BPE) or trainer.treat_whitespace_as_suffix:
            raise ValueError("only unigram and BPE models with leading space markers are supported")
        if any(p.type == _USER_DEFINED for p in spec.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        names = [p.piece for p in spec.pieces]
        if trainer.model_type == _UNIGRAM:
            model = models.Unigram([(p.piece, p.score) for p in spec.pieces], trainer.unk_id, trainer.byte_fallback)
        else:
            model = models.BPE(
                vocab={n: k for k, n in enumerate(names)}, merges=self._merges(spec.pieces), unk_token=names[trainer.unk_id],
                fuse_unk=True, byte_fallback=trainer.byte_fallback,
            )
        self.tokenizer = Tokenizer(model)
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
        steps = [normalizers.Precompiled(normal.precompiled_charsmap)] if normal.precompiled_charsmap else []
        if normal.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.prefix = SPACE if normal.add_dummy_prefix else ""
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.splits = trainer.model_type == _BPE and not steps and not any(SPACE in n.lstrip(SPACE) for n in names)
        self.begins = np.array([n.startswith(SPACE) for n in names])
        shown = [bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE_PIECE else p.piece.replace(SPACE, " ").encode() for p in spec.pieces]
        self.sizes = np.array([len(s) for s in shown])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(shown), np.uint8)
        self.forget()

    @staticmethod
    def _merges(pieces) -> list[tuple[str, str]]:
        """Every way to make a piece of two others, best piece first."""
        place = {p.piece: k for k, p in enumerate(pieces)}
        found = []
        for p in pieces:
            if p.type == _NORMAL:
                halves = [(p.piece[:k], p.piece[k:]) for k in range(1, len(p.piece))]
                found += [(-p.score, place[a], place[b], a, b) for a, b in halves if a in place and b in place]
        return [(a, b) for *_, a, b in sorted(found)]

    def forget(self) -> None:
        """Empty the store of words: sorted keys, and where each one's ids stand in ``pool``."""
        self.keys, self.pool = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.start, self.size, self.passed = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        marked = [t.replace(" ", SPACE) for t in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]

    def _original_ids(self, words: list[str]) -> list[list[int]]:
        """What the original gives for words inside a text, here behind an x."""
        before = len(self.original.encode("x"))
        return [ids[before:] for ids in self.original.encode(["x" + w for w in words], num_threads=1)]

    def _encode_words(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """The ids of each word, and whether both libraries agree on them."""
        out, passed = [None] * len(words), np.ones(len(words), bool)
        plain = [k for k, w in enumerate(words) if len(w) > 1 and w[0] == " " and w[1] != " "]
        alone = set(range(len(words))) - set(plain)
        groups = [plain[k : k + JOINED] for k in range(0, len(plain), JOINED)]
        joined = ["".join(words[k] for k in group) for group in groups]
        for group, ids, other in zip(groups, self._ids(joined), self._original_ids(joined)):
            found = np.array(ids, np.int32)
            cuts = np.flatnonzero(self.begins[found])
            if ids == other and len(cuts) == len(group):
                for k, part in zip(group, np.split(found, cuts[1:])):
                    out[k] = part
            else:
                alone.update(group)
        rest = sorted(alone)
        for k, ids, other in zip(rest, self._ids([words[k] for k in rest]), self._original_ids([words[k] for k in rest])):
            out[k], passed[k] = np.array(other, np.int32), ids == other
        return out, passed

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        found, passed = self._encode_words(words)
        size = np.array([len(ids) for ids in found])
        start = len(self.pool) + np.cumsum(size) - size
        at = np.searchsorted(self.keys, keys)
        self.pool = np.concatenate([self.pool, *found])
        for name, new in {"keys": keys, "start": start, "size": size, "passed": passed}.items():
            setattr(self, name, np.insert(getattr(self, name), at, new))

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of some rows' prefixed texts, each row's number of ids, and whether it is verified and restored."""
        rows = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(rows, np.int64), np.ones(rows, bool), np.ones(rows, bool)
        first = data == 32
        first[1:] &= data[:-1] != 32
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(data))
        keys, where, word = np.unique(_word_keys(data, starts, sizes), return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            texts = data.tobytes()
            self._learn(keys[new], [texts[a : a + n].decode() for a, n in zip(starts[where[new]].tolist(), sizes[where[new]].tolist())])
        known = np.searchsorted(self.keys, keys)[word]
        ids = self.pool[_places(self.start[known], self.size[known])]
        at = np.searchsorted(starts, offsets)
        ends = np.append(0, np.cumsum(self.size[known]))[at]
        failed = np.append(0, np.cumsum(~self.passed[known]))[at]
        back = self.bytes[_places(self.starts[ids], self.sizes[ids])]
        if np.array_equal(back, data):
            restored = np.ones(rows, bool)
        else:
            cuts = np.append(0, np.cumsum(self.sizes[ids]))[ends]
            restored = np.array([np.array_equal(back[a:b], data[c:d]) for a, b, c, d in zip(cuts, cuts[1:], offsets, offsets[1:])])
        return ids, np.diff(ends), np.diff(failed) == 0, restored

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, each text's number of ids, and whether it is verified and restored."""
        if not self.splits:
            return self._encode_whole([t or "" for t in texts.to_pylist()])
        plain = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        if self.prefix:
            plain = pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(" ", plain, ""))
        return tuple(map(np.concatenate, zip(*(self._encode_slice(data, offsets) for _, data, offsets in text_slices(plain, SLICE_BYTES)))))

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        normal = [self.normalizer.normalize_str(t) for t in texts] if self.normalizer else texts
        normal = [t.replace(SPACE, " ") for t in normal]
        ids = self._ids([self.prefix.replace(SPACE, " ") + t if t else "" for t in normal])
        theirs = self.original.encode(texts, num_threads=1)
        restored = np.array([a == b for a, b in zip(self.decode(theirs), normal)])
        joined = np.array([k for one in theirs for k in one], np.int32)
        return joined, np.array([len(one) for one in theirs]), np.array([a == b for a, b in zip(ids, theirs)]), restored

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [t[1:] if self.prefix and t[:1] == " " else t for t in self.tokenizer.decode_batch(ids, skip_special_tokens=False)]


@lru_cache(maxsize=2)
def _pieces(data: bytes) -> Pieces:
    return Pieces(data)


def encode(docs: DataFrame, data: bytes) -> DataFrame:
    """doc_id, n_tokens, token_ids, verified and restored for every row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(data)

    def step(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            ids, sizes, verified, restored = _pieces(sent.value).encode(part.column("text"))
            null = part.column("text").is_null().to_numpy(zero_copy_only=False)
            offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32), mask=np.append(null, False))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.array(verified), pa.array(restored)],
                ["doc_id", "n_tokens", "token_ids", "verified", "restored"],
            )

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return tables.map_batches(docs, step, "doc_id long, n_tokens long, token_ids array<int>, verified boolean, restored boolean")


def decode(encoded: DataFrame, data: bytes) -> DataFrame:
    """doc_id and text from doc_id and token_ids."""
    sent = encoded.sparkSession.sparkContext.broadcast(data)

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = batch.column("token_ids").to_pylist()
        texts = _pieces(sent.value).decode([x or [] for x in ids])
        texts = [None if x is None else t for x, t in zip(ids, texts)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tables.map_batches(encoded.select(F.col("doc_id").cast("long"), "token_ids"), step, "doc_id long, text string")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode(tables.read(spark, tables_dir, "documents"), model_bytes(spark))
