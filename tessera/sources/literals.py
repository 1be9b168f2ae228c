"""Literal rows typed by a table's declared schema.

Values may be given as Python objects of the right type or as text, which is
converted the way a SQL literal would be: '2026-10-20' to a date,
'2026-03-20 10:00:00' to a timestamp, '12.50' to a decimal, and a time of
day 'HH:mm' to 'HH:mm:ss'.  Text that does not convert fails the load.
Columns not given are left out, so defaults can be applied afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.rules import pad_time
from tessera.schema import TableSpec


def literal_rows(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``rows`` (dicts) with the declared types of the given columns."""
    given = [c for c in spec.column_names if any(c in r for r in rows)]
    textual = {c for c in given if any(isinstance(r.get(c), str) for r in rows)
               and not isinstance(spec.type_of(c), T.StringType)}
    fields = [T.StructField(c, T.StringType() if c in textual else spec.type_of(c), True)
              for c in given]
    raw = spark.createDataFrame([tuple(r.get(c) for c in given) for r in rows],
                                T.StructType(fields))
    cols = []
    for c in given:
        col = F.col(c)
        if c in spec.time_of_day:
            col = pad_time(c)
        cols.append(col.cast(spec.type_of(c)).alias(c))
    return raw.select(*cols)
