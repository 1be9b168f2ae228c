"""Token counts against greedy matching piece by piece and the tokenizers library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tessera.llm.wordpiece_counts import PieceCounter, count_tokens, load_pieces


def greedy(word, first, later):
    count, pieces = 0, first
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, pieces, count = word[size:], later, count + 1
    return count


pieces = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


@settings(max_examples=600, deadline=None)
@given(pieces, pieces, st.text("abcd", min_size=1, max_size=14))
def test_count_is_that_of_greedy_matching(first, later, word):
    assert PieceCounter(first, later).count(word) == greedy(word, first, later)


def test_real_vocabulary_against_library(spark):
    file = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(file):
        pytest.skip("no vocabulary file in TOKENIZER_DIR")
    first, later = load_pieces(file)
    vocabulary = {p: i for i, p in enumerate(dict.fromkeys([*first, *(f"##{p}" for p in later), "[UNK]"]))}
    library = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**9))
    library.pre_tokenizer = pre_tokenizers.Whitespace()
    texts = ["The quick brown-fox, jumps!", "", None, "naïve Straße… ☃ 東京 x_1", " \n ", "unbelievable " * 3000, "z" * 5000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, "a b", 5)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, first, later).collect()}
    assert {i: n for i, (_, n) in got.items() if i is not None} == {i: len(library.encode(t or "").ids) for i, t in enumerate(texts)}
    assert got[None] == (2, 2) and got[0][0] == 8 and got[4] == (0, 0)
    assert count_tokens(docs.limit(0), first, later).count() == 0
