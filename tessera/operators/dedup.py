"""Removing exact repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns, nulls equal: one scan and one shuffle."""
    return df.dropDuplicates()
