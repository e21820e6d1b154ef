"""Token ids against the sentencepiece library, and exact round trips."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from shelfwatch.llm import pieces, tables
from tests.conftest import tables_dir


PROCESSOR = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))


def check(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    data = pieces.model_bytes(spark)
    encoded = pieces.encode(docs, data)
    found = {r.doc_id: r for r in encoded.collect()}
    assert found.keys() == texts.keys()
    for k, text in texts.items():
        ids = None if text is None else PROCESSOR.encode(text)
        assert found[k].token_ids == ids and found[k].n_tokens == len(ids or []) and found[k].verified and found[k].restored, (k, text and text[:80])
    assert {r.doc_id: r.text for r in pieces.decode(encoded, data).collect()} == {k: t and t.replace("▁", " ") for k, t in texts.items()}


def test_documents(spark):
    check(spark, tables.read(spark, tables_dir("sf0.01"), "documents").select("doc_id", "text"))


def test_odd_rows(spark):
    texts = [None, "", " ", "    ", "a", " a  b   c ", "line\n\n next\t\tx", "😀 é 漢字 \x00\x7f", "▁x ▁ y", "<s> </s> <unk> <0x41>", "x" * 100_000, "word " * 300_000, "nbsp here", "é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' as token_ids")
    check(spark, docs.select("doc_id", "text"))
    assert pieces.encode(docs, pieces.model_bytes(spark)).count() == len(texts)
    assert pieces.encode(docs.limit(0), pieces.model_bytes(spark)).count() == 0


def _written_model(kind, rule):
    """A model written down piece by piece, with scores by rank."""
    spec = sentencepiece_model_pb2.ModelProto()
    kinds = spec.SentencePiece
    letters = "▁abcde$é½1"
    pairs = [a + b for a in letters for b in letters[1:]]
    longer = [a + b for a in pairs[::7] for b in pairs[10::5]]
    special = [("<unk>", kinds.UNKNOWN), ("<s>", kinds.CONTROL), ("</s>", kinds.CONTROL)]
    special += [(f"<0x{k:02X}>", kinds.BYTE) for k in range(256)]
    names = special + [(n, kinds.NORMAL) for n in dict.fromkeys([*pairs, *longer, *letters]) if "▁" not in n[1:]]
    for rank, (name, type_) in enumerate(names):
        # Few different scores, so that different splits of a word often tie.
        score = -float(rank) if kind == "BPE" else -float(1 + rank % 3)
        spec.pieces.add(piece=name, type=type_, score=score if type_ == kinds.NORMAL else 0.0)
    spec.trainer_spec.model_type = getattr(spec.trainer_spec, kind)
    spec.trainer_spec.byte_fallback = True
    spec.normalizer_spec.add_dummy_prefix = True
    spec.normalizer_spec.remove_extra_whitespaces = rule != "identity"
    if rule != "identity":
        ready = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        spec.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.ModelProto.FromString(ready).normalizer_spec.precompiled_charsmap
    return spec.SerializeToString()


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc"])
@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
def test_other_kinds_of_models(kind, rule):
    # Made-up words.
    rng = random.Random(5)
    words = ["".join(rng.choices("aabcde$é½", k=rng.randrange(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(300)]
    texts += ["", " ", "a  b ", "$$$ $$$$$ $$", "ﬁ ① ½", "漢字 zz", None]
    both = pieces.Pieces(_written_model(kind, rule))
    ids, sizes, verified, _ = both.encode(pa.array(texts, pa.string()))
    theirs = [both.original.encode(t or "") for t in texts]
    assert sizes.tolist() == [len(x) for x in theirs] and ids.tolist() == [k for x in theirs for k in x]
    own = both._ids([" " + t for t in texts[:300]]) if rule == "identity" else None
    assert own is None or verified[:300].tolist() == [a == b for a, b in zip(own, theirs)]
    assert kind == "UNIGRAM" or verified.mean() > 0.95


def test_words_that_fill_the_store(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    monkeypatch.setattr(pieces, "SLICE_BYTES", 200)
    both = pieces.Pieces(PROCESSOR.serialized_model_proto())
    texts = [" ".join(f"w{k * n % 977}" for k in range(40)) for n in range(60)]
    for part in (texts, texts[::-1]):
        ids, _, verified, restored = both.encode(pa.array(part))
        assert ids.tolist() == [k for t in part for k in PROCESSOR.encode(t)] and verified.all() and restored.all()
