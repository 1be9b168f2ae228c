"""Search against scoring every document for every item with whole numbers."""

import math
import random
import re
from collections import Counter

import numpy as np

from tessera.llm import lexical_search
from tessera.llm.lexical_search import scores, top_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    docs = [(d, Counter(words(t))) for d, t in docs if d is not None]
    n_docs, total = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs)
    holders = Counter(w for _, c in docs for w in c)
    asked = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(words(text))
    out = set()
    for item, terms in asked.items():
        found = []
        for doc, counts in docs:
            m = 100 - 50 + 50 * counts.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[w] + 1))) * (10**9 * counts[w] // (1000 * counts[w] + 20 * m))
                        for w in terms if w in counts)
            if score > 0:
                found.append((-score, doc))
        out |= {(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(found)[:k], 1)}
    return out


def corpus():
    rng = random.Random(3)
    some = [f"w{i}" for i in range(60)] + ["É", "é", "Ünï", "x-y", "A1"]
    docs = [(i, " ".join(rng.choices(some, k=rng.randrange(1, 40)))) for i in range(400)]
    docs += [(1000 + i, docs[i % 7][1]) for i in range(300)]
    docs += [(None, "w1 w2"), (7, None), (8, ""), (9, "?! --"), (5000, "w3 É_" * 200_000), (5, "w1"), (5, "w1"), (-3, "W1 w1")]
    items = [(i, " ".join(rng.choices(some, k=rng.randrange(1, 9)))) for i in range(40)]
    return docs, items + [(50, None), (51, ""), (52, "nowhere"), (None, "w1"), (3, "w9 w1"), (60, "W1 w1")]


def test_search_is_exact(spark, monkeypatch):
    docs, items = corpus()
    want = brute(docs, items, 9)
    frames = [spark.createDataFrame([(*r, 1, "x") for r in rows], schema).repartition(5) for rows, schema in (
        (docs, "doc_id long, text string, n int, words string"), (items, "item_id long, text string, word int, rank string"))]
    assert set(map(tuple, top_documents(*frames, 9).collect())) == want
    # Several blocks of items, tiles of few documents and items.
    for name, value in (("BLOCK_WORDS", 60), ("TILE_ITEMS", 4), ("TILE_DOCUMENTS", 16)):
        monkeypatch.setattr(lexical_search, name, value)
    got = top_documents(*frames, 9).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert top_documents(frames[0].limit(0), frames[1]).count() == 0
    assert top_documents(frames[0], frames[1].limit(0)).count() == 0


def test_sums_beyond_doubles_are_exact():
    rng = np.random.default_rng(1)
    weights = rng.integers(2**31, 2**32, (50, 3)).astype(float)
    values = rng.integers(900_000, 1_000_000, 50)
    got = scores(np.zeros(50, int), np.arange(50), values, 1, weights)
    want = [sum(int(v) * int(w) for v, w in zip(values, column, strict=True)) for column in weights.T]
    assert got[0].tolist() == want and min(want) > 2**53
