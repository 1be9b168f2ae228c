"""Encoding against the library's own best path, chunks against whole texts, and round trips."""

import functools
import os
import random

import numpy as np
import pytest
import sentencepiece

from tessera.llm.piece_codec import SPACE, Encoder, combine, crossings, decode, encode, load_model

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="no model file in TOKENIZER_DIR")

TEXTS = ["Hello world", " two  spaces ", "naïve Straße\n\nunbelievably long-winded words, 12.5%", "日本語のテキスト ☃🙂", "", "x" * 300]


@pytest.fixture(scope="module")
def model():
    return load_model(FILE)


def score(model, ids):
    by_id = {i: s for i, s in model.scores.values()}
    return sum(by_id.get(int(i), 0) for i in ids)


def ids_of(encoder, text):
    return np.frombuffer(encoder.encode(SPACE + text.replace(" ", SPACE)), "<u4").tolist() if text else []


def test_best_path_is_that_of_the_library(model):
    pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    with open(FILE, "rb") as f:
        proto = pb2.ModelProto.FromString(f.read())
    proto.trainer_spec.model_type = pb2.TrainerSpec.UNIGRAM
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    encoder, rng = Encoder(model), random.Random(3)
    letters = "etaoinshrdlu" * 3 + "ABCxyzéü,.-"
    for _ in range(300):
        text = " ".join("".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(rng.randrange(1, 8)))
        assert score(model, ids_of(encoder, text)) == score(model, library.encode(text))


@pytest.mark.parametrize("size", [3, 16, 17, 50])
def test_chunks_cross_cuts_where_the_whole_path_does(model, size):
    encoder = Encoder(model)
    for text in [t for t in TEXTS if t] + ["unbelievable-incomprehensibilities " * 5]:
        spaced = SPACE + text.replace(" ", SPACE)
        cuts = list(range(0, len(spaced), size))
        matrices = [encoder.transfer(spaced[c:c + size + model.longest - 1], len(spaced[c:c + size])) for c in cuts]
        at = crossings(matrices)
        bounds = [c + a for c, a in zip([*cuts, len(spaced)], at, strict=True)]
        ids = b"".join(encoder.encode(spaced[a:b]) for a, b in zip(bounds, bounds[1:], strict=False) if b > a)
        assert score(model, np.frombuffer(ids, "<u4")) == score(model, ids_of(encoder, text))
        whole = functools.reduce(combine, matrices)[0, 0]
        right = combine(matrices[0], functools.reduce(combine, matrices[1:]))[0, 0] if len(matrices) > 1 else whole
        assert whole == right


def test_round_trip(spark, model):
    texts = [*TEXTS, "word and more " * 11_000, "s" * 70_000 + " end"]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)] + [(99, None, "a", 1), (None, "no id", "a", 1), (6, texts[6], "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, row int").repartition(3)
    encoded = encode(docs, model)
    got = sorted(((r.doc_id, r.text) for r in decode(encoded, model).collect()), key=repr)
    assert got == sorted(((i, t or "") for i, t, *_ in rows), key=repr)
    # A lone byte of a character, and no ids at all.
    byte = [model.byte_ids[0xC3]]
    odd = spark.createDataFrame([(1, None), (2, []), (3, byte + byte)], "doc_id long, ids array<int>")
    assert [r.text for r in decode(odd, model).orderBy("doc_id").collect()] == ["", "", "\ufffd"]
    encoder = Encoder(model)
    for r in encoded.where("doc_id < 8").collect():
        assert score(model, r.ids) == score(model, ids_of(encoder, texts[r.doc_id]))
    assert encode(docs.limit(0), model).count() == 0
