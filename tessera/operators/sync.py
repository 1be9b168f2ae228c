"""What changed between two states of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

CHANGES = ("inserted", "updated", "deleted")


def row_changes(old: DataFrame, new: DataFrame, key: str, counts: Observation | None = None) -> DataFrame:
    """The rows that differ between two states of a table whose keys are unique in each.

    Result: change ('inserted', 'updated' or 'deleted'), the key, and the whole row before and
    after.  Null equals null, and text compares exactly.  Once the result is computed, ``counts`` has the
    number of rows of each change, and of those that are ``unchanged``.
    """
    before, after = (df.select(F.col(key), F.struct(*df.columns).alias(name)) for df, name in ((old, "before"), (new, "after")))
    change = (F.when(F.col("before").isNull(), "inserted").when(F.col("after").isNull(), "deleted")
              .when(~F.col("before").eqNullSafe(F.col("after")), "updated"))
    rows = before.join(after, key, "full").select(change.alias("change"), key, "before", "after")
    if counts is not None:
        rows = rows.observe(counts, *(F.count_if(F.col("change") == kind).alias(kind) for kind in CHANGES),
                            F.count_if(F.col("change").isNull()).alias("unchanged"))
    return rows.where("change IS NOT NULL")
