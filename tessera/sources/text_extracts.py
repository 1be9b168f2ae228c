"""Tables delivered as text files that know no types.

A file holds one JSON object per line, every value a text or null.  Line breaks, quotes and
separators within texts are escaped, so large files are still read by many tasks, and an
empty text stays apart from a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.schema import TableSpec


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.json"


def read_extract(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """The table's declared columns, all as text; a line that isn't a JSON object fails the read."""
    texts = T.StructType([T.StructField(c, T.StringType()) for c in spec.column_names])
    return spark.read.schema(texts).option("mode", "FAILFAST").json(extract_path(data_dir, spec.name))


def write_extract(texts: DataFrame, data_dir: str, name: str) -> None:
    texts.write.mode("overwrite").option("ignoreNullFields", "false").json(extract_path(data_dir, name))
