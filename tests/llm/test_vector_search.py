"""Exact search against comparing every query with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.vector_search import segment_sums, top_products


def brute(rows, k):
    good = [(i, v) for i, v in rows if i is not None and v and all(x is not None for x in v)]
    out = set()
    for q, a in good:
        if q % 10 == 0:
            found = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in good if i != q and len(a) == len(b))
            out |= {(q, r, i, -s) for r, (s, i) in enumerate(found[:k], 1)}
    return out


@pytest.mark.parametrize("scale", [3, 900, 2**24])
def test_search_is_exact(spark, scale):
    rng = np.random.default_rng(scale)
    rows = [(i, rng.integers(-scale, scale + 1, 19).tolist()) for i in range(300)]
    rows += [(300 + i, rows[i][1]) for i in range(40)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_products(frame, F.col("vec_id") % 10 == 0, 7)
    assert set(map(tuple, got.collect())) == brute(rows, 7)


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [5, None]), (2, None), (3, []), (None, [9, 9]), (4, [1, 1]), (4, [1, 1]), (5, [1, 2, 3]), (10, [0, 0])]
    schema = "vec_id long, vector array<long>, length int, query string"
    frame = spark.createDataFrame([(*r, 1, "q") for r in rows], schema)
    got = sorted(map(tuple, top_products(frame, F.col("vec_id") % 10 == 0, 9).collect()))
    assert got == [(0, 1, 4, 3), (0, 2, 4, 3), (0, 3, 10, 0), (10, 1, 0, 0), (10, 2, 4, 0), (10, 3, 4, 0)]
    assert top_products(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_segment_sums_bound_products():
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(50, 21)), rng.normal(size=(60, 21))
    coarse, fine = (segment_sums(a, s) @ segment_sums(b, s).T for s in (2, 8))
    assert (coarse >= a @ b.T - 1e-9).all() and (fine >= a @ b.T - 1e-9).all() and fine.mean() < coarse.mean()
