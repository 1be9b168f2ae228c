"""Loads of text extracts into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.typed_values import split_by_fit
from tessera.schema import TableSpec
from tessera.sources.releases import publish
from tessera.sources.text_extracts import read_extract


def load_text_extracts(spark: SparkSession, data_dir: str, specs: list[TableSpec], out_dir: str) -> DataFrame:
    """Load text files into typed tables and list every value that doesn't fit its declared type.

    Rows whose values all fit are published under the table's name, the others as text under
    ``rejected_<name>``, all as one release in ``out_dir``.  Returns the distinct misfits: table_name, row_id
    (the row's key, null if that doesn't fit either), column_name and raw_value.
    """
    tables = {}
    for spec in specs:
        tables[spec.name], tables[f"rejected_{spec.name}"] = split_by_fit(read_extract(spark, data_dir, spec), spec)
    release = publish(spark, tables, out_dir)
    found = None
    for spec in specs:
        name = f"rejected_{spec.name}"
        rejected = spark.read.schema(tables[name].schema).parquet(f"{release}/{name}.parquet")
        rows = rejected.select(F.lit(spec.name).alias("table_name"), F.col(spec.key).try_cast("bigint").alias("row_id"), F.inline("misfits"))
        found = rows if found is None else found.unionByName(rows)
    return found.distinct()
