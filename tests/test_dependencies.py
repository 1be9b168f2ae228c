"""Minimal dependencies against trying every pair of rows for every column set."""

import random
from itertools import combinations

import pytest

from tessera.operators import dependencies
from tessera.operators.dependencies import minimal_dependencies


def brute(rows, names):
    found = set()
    for column in range(len(names)):
        holding = []
        for size in range(len(names)):
            for columns in combinations([c for c in range(len(names)) if c != column], size):
                if not any(set(h) <= set(columns) for h in holding) and all(
                        a[column] == b[column] or any(a[c] != b[c] for c in columns) for a, b in combinations(rows, 2)):
                    holding.append(columns)
        found |= {(",".join(names[c] for c in h), names[column]) for h in holding}
    return found


@pytest.mark.parametrize("sample", [1, 5, 1000])
def test_all_minimal_dependencies_are_found(spark, monkeypatch, sample):
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", sample)
    monkeypatch.setattr(dependencies, "SETS_AT_ONCE", 5)
    rng = random.Random(sample)
    names = ["id", "a", "b", "c", "d", "one"]
    rows = []
    for i in range(40):
        a, b = rng.choice(["x", "X", "x ", None]), rng.choice([1, 2, None])
        rows.append((i // 2, a, b, f"{a}{b}", rng.randrange(4) if i % 2 == 0 else rows[-1][4], "k"))
    rows += rows[:5]
    frame = spark.createDataFrame(rows, "id int, a string, b int, c string, d int, one string")
    got = {(",".join(columns), c) for columns, c in minimal_dependencies(frame)}
    want = brute(rows, names)
    assert got == want and {("", "one"), ("a,b", "c")} <= want
    assert {(tuple(s), c) for s, c in minimal_dependencies(frame.limit(0))} == {((), n) for n in names}


def test_only_agreeing_rows_are_counted_in_full(spark, monkeypatch):
    counted = []

    def count(df, sets):
        counted.append(df.count())
        return count_combinations(df, sets)

    count_combinations = dependencies.count_combinations
    monkeypatch.setattr(dependencies, "count_combinations", count)
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", 50)
    rows = [(i, i // 40, i % 40) for i in range(2000)] + [(2000, 49, 39), (2001, 48, 39)]
    got = minimal_dependencies(spark.createDataFrame(rows, "id int, a int, b int").coalesce(1))
    assert {(",".join(s), c) for s, c in got} == brute(rows, ["id", "a", "b"])
    assert counted and max(counted) < 100
