"""What a bounded memo keeps."""

from tessera.llm.word_cache import WordCache


def test_words_in_use_are_worked_out_once():
    made = []
    cache = WordCache(lambda word: made.append(word) or word * 2, 10)
    for i in range(100):
        assert cache["often"] == "oftenoften" and cache[f"w{i}"] == f"w{i}" * 2
    assert made.count("often") == 1 and len(made) == 101
    assert len(cache) + len(cache.older) <= 10
