"""Texts turned into the declared types of a table, value by value."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.rules import not_a_time
from tessera.schema import TableSpec


def typed(spec: TableSpec, column: str) -> Column:
    """A text column as its declared type; null where the text doesn't fit it."""
    return F.col(column).try_cast(spec.type_of(column))


def misfits(spec: TableSpec, column: str) -> Column:
    """True where a text is no value of the column's declared type.

    Numbers out of range, decimals with too many digits before the point, days that a month lacks and
    times of day off the clock don't fit.  Further decimal places are rounded, and null always fits.
    """
    if column in spec.time_of_day:
        return not_a_time(column)
    if isinstance(spec.type_of(column), T.StringType):
        return F.lit(False)
    return F.col(column).isNotNull() & typed(spec, column).isNull()


def split_by_fit(texts: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Typed rows of which every value fits, and the others as text.

    The others have a further column ``misfits``: name and raw text of each value that doesn't fit.
    """
    found = F.array(*(F.when(misfits(spec, c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))) for c in spec.column_names))
    fits = reduce(and_, (~misfits(spec, c) for c in spec.column_names))
    good = texts.where(fits).select(*(typed(spec, c).alias(c) for c in spec.column_names))
    return good, texts.where(~fits).withColumn("misfits", F.array_compact(found))
