"""Finding the functional dependencies that a table's rows support.

Column sets are tried by size, the empty one first.  A set determines a column if adding the
column gives no more distinct combinations.  Sets that hold a known determinant of the column,
or a column that the rest of the set determines, can't give a minimal dependency and are
skipped.  What remains is first put to a small sample: two rows refute a dependency wherever
they are found.  Those that the sample upholds are tried on all rows.

Only rows that agree in the whole determinant can refute a dependency.  So the rows' hashes are
counted first, one short value for each row and determinant.  Most sets that uphold a sample turn out to be
keys, or nearly so: then few rows or none are left, whose combinations are counted in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources import write_and_reload

#: Rows of the sample that refutes dependencies; it changes the work, never the result.
SAMPLE_ROWS = 10_000
#: Column sets counted in one pass; every row is copied once for each.
SETS_AT_ONCE = 32
#: Up to this share of rows that agree with another one, only those rows are counted in full.
FEW_AGREE = 0.1

Columns = frozenset[str]


def count_combinations(df: DataFrame, sets: list[Columns]) -> dict[Columns, int]:
    """The number of distinct combinations of values in each column set; null equals null."""
    counts = {}
    for start in range(0, len(sets), SETS_AT_ONCE):
        part = sets[start:start + SETS_AT_ONCE]
        used = [c for c in df.columns if any(c in s for s in part)]
        groups = df.select(*used).groupingSets([[F.col(c) for c in used if c in s] for s in part], *used).agg(F.grouping_id().alias("_left_out"))
        # The bits of the grouping id are set for the columns that are left out.
        found = dict(map(tuple, groups.groupBy("_left_out").count().collect()))
        counts |= {s: found.get(sum(1 << i for i, c in enumerate(reversed(used)) if c not in s), 0) for s in part}
    return counts


def upheld(df: DataFrame, likely: list[tuple[Columns, str]]) -> list[tuple[Columns, str]]:
    """Those of the dependencies (determinant, determined column) that no two rows refute."""
    rows, held = df.count(), []
    determinants = sorted({columns for columns, _ in likely}, key=sorted)
    for start in range(0, len(determinants), SETS_AT_ONCE):
        part = determinants[start:start + SETS_AT_ONCE]
        hashes = [F.xxhash64(F.lit(i), *(F.col(c) for c in df.columns if c in columns)) for i, columns in enumerate(part)]
        # Rows that agree have one hash; rows that share it by chance are told apart by the full count.
        repeated = write_and_reload(df.sparkSession, df.select(F.posexplode(F.array(*hashes)).alias("_set", "_hash"))
                                    .groupBy("_set", "_hash").count().where("count > 1"), new_run_dir(df.sparkSession, "agreeing"))
        agree = dict(map(tuple, repeated.groupBy("_set").agg(F.sum("count")).collect()))
        few = [i for i, n in agree.items() if n <= FEW_AGREE * rows]
        counts = {}
        for chosen in (few, [i for i in agree if i not in few]):
            tried = [(columns, c) for columns, c in likely if columns in {part[i] for i in chosen}]
            if not tried:
                continue
            # A row may come once for each determinant in which it agrees with others: repeated rows count once.
            among = df if chosen is not few else (
                df.withColumn("_hash", F.explode(F.array(*(hashes[i] for i in few))))
                .join(repeated.where(F.col("_set").isin(few)).select("_hash"), "_hash", "left_semi").drop("_hash"))
            found = count_combinations(among, sorted({s for columns, c in tried for s in (columns, columns | {c})}, key=sorted))
            # All rows agree in the empty set.
            counts |= {(columns, c): found[columns | {c}] <= (found[columns] if columns else 1) for columns, c in tried}
        held += [(columns, c) for columns, c in likely if columns in part and counts.get((columns, c), True)]
    return held


class _Sample:
    """Distinct combinations among a few rows."""

    def __init__(self, rows: pd.DataFrame):
        self.codes = {c: pd.factorize(rows[c], use_na_sentinel=False)[0] for c in rows}
        self.size = len(rows)

    def count(self, columns: Columns) -> int:
        code = np.zeros(self.size, np.int64)
        for c in columns:
            code = np.unique(code * (self.size + 1) + self.codes[c], return_inverse=True)[1]
        return len(np.unique(code))


def minimal_dependencies(df: DataFrame) -> list[tuple[list[str], str]]:
    """All minimal dependencies (columns of the determinant in table order, determined column).

    No two rows agree in the whole determinant and differ in the determined column, and no smaller part
    of the determinant does as well.  The empty set determines columns of one value.  Null equals
    null only.  In a table without rows the empty set determines every column.
    """
    sample = _Sample(df.limit(SAMPLE_ROWS).toPandas())
    found: dict[str, list[Columns]] = {c: [] for c in df.columns}

    def determined(column: str, columns: Columns) -> bool:
        return any(known <= columns for known in found[column])

    for size in range(len(df.columns)):
        likely = []
        for columns in map(frozenset, combinations(df.columns, size)):
            if any(determined(c, columns - {c}) for c in columns):
                continue
            count = sample.count(columns)
            likely += [(columns, c) for c in df.columns
                       if c not in columns and not determined(c, columns) and sample.count(columns | {c}) == count]
        for columns, c in upheld(df, likely) if likely else []:
            found[c].append(columns)
    return [([c for c in df.columns if c in columns], column) for column, sets in found.items() for columns in sets]
