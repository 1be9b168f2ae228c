"""Finding test items in small invented documents, whole and edited."""

import random

import numpy as np
import pytest

from tessera.llm.decontamination import EQUAL, GAP, UNEQUAL, best_alignment, find_items


def plain_alignment(a, b):
    score = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            score[i][j] = max(0, score[i - 1][j] + GAP, score[i][j - 1] + GAP,
                              score[i - 1][j - 1] + (EQUAL if x == y else UNEQUAL))
    return max(map(max, score))


@pytest.mark.parametrize("seed", range(20))
def test_alignment_points_are_those_of_the_full_table(seed):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(0, 4, rng.integers(1, 15)), rng.integers(0, 4, rng.integers(1, 40))
    assert best_alignment(a, b)[0] == plain_alignment(a, b)


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_copies_and_edited_copies_are_found(spark, words):
    items = [words(20 + i) for i in range(6)]
    edited = list(items[2])
    edited[5], edited[15] = "other", "words"
    del edited[10]
    docs = [(1, words(50) + items[0] + words(30)), (2, words(200)), (3, items[1]), (4, words(9) + edited + words(5)),
            (5, items[3][:6] + words(90)), (6, words(40) + items[4] + words(3000) + items[5])]
    got = find_items(spark.createDataFrame([(i, " ".join(w).upper()) for i, w in docs], "doc_id long, text string"),
                     spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    rows = {(r.doc_id, r.item_id): r for r in got.collect()}
    assert set(rows) == {(1, 0), (3, 1), (4, 2), (6, 4), (6, 5)}
    assert rows[1, 0][2:] == (1.0, 50, 70) and rows[6, 5][2:] == (1.0, 3064, 3089)
    assert 0.7 < rows[4, 2].score < 1 and rows[4, 2].start == 9


def test_an_edited_copy_is_found_beside_verbatim_ones(spark, words):
    item = words(38)
    edited = [f"new{i}" if i in (4, 11, 18, 25, 32) else w for i, w in enumerate(item)]
    docs = [(1, words(20) + edited + words(20)), *((i, words(20) + item + words(20)) for i in range(2, 5))]
    got = find_items(spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"),
                     spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    rows = {r.doc_id: r for r in got.collect()}
    assert set(rows) == {1, 2, 3, 4} and 0.75 < rows[1].score < 0.85 and rows[1][3:] == (20, 58)


@pytest.mark.parametrize(("changed", "recall"), [(0.1, 1), (0.2, 0.97), (0.25, 0.9)])
def test_recall_of_edited_copies(spark, words, changed, recall):
    """Every word is replaced with a chance of ``changed``; all items begin with the same phrase."""
    rng = random.Random(8)
    items = ["which of the following is true about".split() + words(rng.randrange(25, 45)) for _ in range(60)]
    docs = [(i, words(30) + [f"new{rng.random()}" if rng.random() < changed else w for w in item] + words(30)) for i, item in enumerate(items)]
    docs += [(100 + i, "which of the following is true about".split() + words(40)) for i in range(60)]
    got = find_items(spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string"),
                     spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in got) and len(got) >= recall * len(items)


def test_odd_rows(spark, words):
    item = " ".join(words(12))
    docs = [(1, item, 0), (1, item, 0), (2, None, 0), (3, "", 0), (None, item, 0), (4, "a b", 0)]
    items = [(7, item), (7, item), (8, None), (9, "a b"), (None, item)]
    schema = "doc_id long, text string, score int"
    got = find_items(spark.createDataFrame(docs, schema), spark.createDataFrame(items, "item_id long, text string"))
    assert [tuple(r) for r in got.collect()] == [(1, 7, 1.0, 0, 12)]
    assert find_items(spark.createDataFrame([], schema), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert find_items(spark.createDataFrame(docs, schema), spark.createDataFrame([], "item_id long, text string")).count() == 0
