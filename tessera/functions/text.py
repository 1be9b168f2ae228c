"""Ordering of names.

Names are compared by code point by default (Spark's binary string order).
A collation such as ``"uk"`` or ``"UNICODE"`` orders them the way a reader of
that language expects, e.g. Ukrainian І and Ї after А rather than before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_order(column: str, collation: str | None = None) -> Column:
    """Ascending sort key for a name column, nulls last."""
    col = F.col(column) if collation is None else F.collate(F.col(column), collation)
    return col.asc_nulls_last()
