"""Near-duplicate groups against comparing every pair of small invented texts."""

import random
import re

import numpy as np
import pytest

from tessera.llm import near_duplicates as module
from tessera.llm.near_duplicates import choose_prefix, near_duplicates
from tessera.llm.shingles import word_hashes


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def by_brute_force(rows):
    ids = sorted({i for i, _ in rows if i is not None})
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, shingles(t)) for i, t in rows]
    for a, s in sets:
        for b, t in sets:
            if a is not None and b is not None and a < b and s and 100 * len(s & t) >= 80 * len(s | t):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return sorted(((i, len(s), None if i is None else root(i)) for i, s in sets), key=repr)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(seed):
    rng = random.Random(seed)
    rows, common = [], " ".join(f"c{i}" for i in range(12))
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(6, 120))]
        rows += [edited(rng, base, rng.randrange(4)) for _ in range(rng.randrange(1, 14))]
        rows += [" ".join(base)] * rng.randrange(3)
    rows += [f"{common} {edited(rng, 'a b c d e f g h'.split(), 3)}" for _ in range(25)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_are_those_of_all_pairs(spark, seed):
    rows = corpus(seed)
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, got.collect()), key=repr) == by_brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One two"), (5, "one TWO"), (5, "one two"), (6, "x"), (6, "y z"),
            (7, "y z"), (8, "x"), (None, "x"), (9, "É a b c d"), (10, "é a b c d"), (11, "long " * 5000)]
    got = near_duplicates(spark.createDataFrame([(i, t, 1, "s") for i, t in rows],
                                                "doc_id long, text string, n int, first string"))
    want = by_brute_force(rows)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    assert [r for r in want if r[0] == 8] == [(8, 1, 6)]


def test_empty_table(spark):
    got = near_duplicates(spark.createDataFrame([], "doc_id long, text string"))
    assert got.columns == ["doc_id", "n_shingles", "component_id"] and got.count() == 0


def test_longer_prefix_only_where_shingles_are_frequent():
    assert choose_prefix(np.zeros(100), 100) == (1, 21)
    matches, length = choose_prefix(np.full(100, 5.0), 100)
    assert matches > 1 and length == 20 + matches


def test_word_hashes_ignore_block_borders():
    text = ("Alpha beta " * 200_000 + "x" * 3000).encode()
    hashes = word_hashes(text)
    assert len(hashes) == 400_001 and len(np.unique(hashes)) == 3
    assert (word_hashes(b"alpha\tBETA") == hashes[:2]).all()


def test_few_dissimilar_texts_are_compared_in_full(spark, monkeypatch):
    rng, stored = random.Random(5), []
    base = [f"w{i}" for i in range(100)]
    rows = [(i, edited(rng, base, 2)) for i in range(60)]
    keep = module.store
    monkeypatch.setattr(module, "store", lambda df, label: stored.append((label, keep(df, label))) or stored[-1][1])
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=repr) == by_brute_force(rows)
    pairs, links = (sum(df.count() for label, df in stored if label == name) for name in ("pairs", "links"))
    assert links <= pairs <= 4 * links


def test_sketches_never_tell_too_large_a_difference():
    rng = np.random.default_rng(2)
    for size in (1, 5, 31, 33, 700):
        a = rng.integers(0, 2**63, size).astype(np.uint64)
        b = np.concatenate([a[size // 5:], rng.integers(0, 2**63, size // 3).astype(np.uint64)])
        differ = len(np.setxor1d(a, b))
        found = module.least_difference(module.sketch(a), module.sketch(b))
        assert differ / 2 <= found <= differ


def test_links_between_the_same_components_are_followed_once(spark, monkeypatch):
    followed, follow = [], module.connected_components
    monkeypatch.setattr(module, "connected_components", lambda edges: followed.append(edges.count()) or follow(edges))
    labels = spark.createDataFrame([(i, i // 10 * 10) for i in range(40)], "node long, component long")
    links = spark.createDataFrame([(i, 10 + j) for i in range(10) for j in range(10)] + [(35, 50), (36, 50), (60, 61)], "a long, b long")
    got = {r.node: r.component for r in module._joined(labels, links).collect()}
    assert got == {**{i: 0 for i in range(20)}, **{i: i // 10 * 10 for i in range(20, 40)}, 50: 30, 60: 60, 61: 60}
    assert followed == [3]


def test_near_copies_too_far_apart_hardly_meet(spark, monkeypatch):
    rng, met, meetings = random.Random(3), [], module._meetings
    base = [f"w{i}" for i in range(150)]
    rows = [(i, edited(rng, base, 4 if i % 3 else 1)) for i in range(90)]
    monkeypatch.setattr(module, "_meetings", lambda now: met.append(meetings(now).count()) or meetings(now))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(1))
    assert sorted(map(tuple, got.collect()), key=repr) == by_brute_force(rows)
    assert len(met) == 1 and met[0] <= 4 * len(rows)  # the 60 texts with four edits alone make 1,770 pairs
