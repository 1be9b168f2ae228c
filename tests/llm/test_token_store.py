"""Token files against the tokenizer library, on invented texts."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import token_store
from tessera.llm.token_store import END_ID, WordEncoder, read_tokens, token_digests, write_tokens

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="no tokenizer file in TOKENIZER_DIR")

TEXTS = ["Hello, WORLD! It's 12.5% off", "", "  ", "don't we'll x'S", "a<|endoftext|>b <|startoftext|>", "ΑΣ ΟΔΟΣ İstanbul",
         "été ́x ñ", "naïve Straße ½ ² ÀÉ", "日本語 テキスト　です", "a\x1cb a\x85b\xa0c \x00", "🙂🙂 ok" * 9,
         "'sing 're're 't", "word " * 4000, "x" * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    with open(FILE, encoding="utf-8") as f:
        return WordEncoder(f.read())


def ids(encoder, text):
    return np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()


@pytest.mark.parametrize("text", TEXTS)
def test_word_by_word_is_the_whole_text(encoder, tokenizer, text):
    assert ids(encoder, text) == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" 'sStTreEVdDLlm.,é\n<|>"), max_size=40))
def test_any_text(encoder, tokenizer, text):
    assert ids(encoder, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_that_differ_in_case_or_signs_are_worked_out_once(encoder, tokenizer, monkeypatch):
    made = []
    monkeypatch.setattr(encoder.words, "make", lambda unit: made.append(unit) or encoder._word(unit))
    texts = ["Zyxo, zyxo! (ZYXO)", "zyxo\u00e8. zyxo\u00e8? 2\u00d73 \u0130zyxo", None, "zyxo77zyxo"]
    got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(pa.array(texts))]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted(u.decode() for u in made if b"zyxo" in u) == ["zyxo", "zyxo\u00e8", "\u0130zyxo"]


def test_files_hold_every_document_in_order(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_DOCS", 3)
    rows = [(i * 7 % 41, TEXTS[i % len(TEXTS)], "x", 0) for i in range(41)] + [(None, "no id", "x", 0), (50, None, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, part int").repartition(5)
    path = write_tokens(docs, FILE, str(tmp_path / "tokens"))
    got = sorted(read_tokens(spark, path).collect(), key=lambda r: r.start)
    want = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    start = 0
    for row, (doc, text, *_) in zip(got, want, strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert (row.doc_id, row.start, row.ids) == (doc, start, expected)
        start += len(expected)
    digests = {(r.doc_id, r.start): (r.n_tokens, r.ids_crc32) for r in token_digests(spark, path).collect()}
    assert digests == {(r.doc_id, r.start): (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in got}


def test_empty_table(spark, tmp_path):
    path = write_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE, str(tmp_path / "none"))
    assert read_tokens(spark, path).count() == 0 and token_digests(spark, path).count() == 0
