"""Merging rows that stand for the same thing, and pointing references to the row kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merged_keys(df: DataFrame, key: str, identity: Column) -> DataFrame:
    """``key`` of every row to drop, and ``kept_<key>`` of the row that stays in its place.

    Rows with equal ``identity`` are one thing, and the one with the smallest key stays; null
    equals nothing.  Identities that many rows share are counted before they are shuffled.
    """
    keyed = df.select(F.col(key), identity.alias("_identity")).where(F.col("_identity").isNotNull())
    shared = keyed.groupBy("_identity").agg(F.min(key).alias(f"kept_{key}"), F.max(key).alias("_last")).where(f"kept_{key} < _last")
    return keyed.join(shared, "_identity").where(F.col(key) > F.col(f"kept_{key}")).select(key, f"kept_{key}").distinct()


def point_to_kept(df: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """``df`` with references to dropped rows replaced by the kept ones; no row comes or goes.

    ``merged`` is what ``merged_keys`` gives.
    """
    dropped, kept = merged.columns
    renamed = merged.select(F.col(dropped).alias("_dropped"), F.col(kept).alias("_kept"))
    return (df.join(renamed, F.col(column) == F.col("_dropped"), "left")
            .withColumn(column, F.coalesce("_kept", column)).select(*df.columns))
