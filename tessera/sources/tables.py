"""Typed reads of the Parquet tables.

Tables live one per Parquet file or folder, ``<data_dir>/<name>.parquet``.
Every read applies the declared schema, so the scan reads exactly the
declared types, and Catalyst still prunes unused columns and pushes filters
into the scan.  A strict read first compares the file's own schema (read
from the Parquet footer, no data scan) with the declared one and fails on
any mismatch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schema import SPECS, TableSpec


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Fail unless the stored columns and types are exactly the declared ones.

    Reads the footer each time: a table may have been rewritten since.
    """
    stored = spark.read.parquet(path).schema
    found = [(f.name, f.dataType) for f in stored.fields]
    expected = list(spec.columns)
    if found != expected:
        raise SchemaMismatch(
            f"{spec.name}: stored columns {[(n, t.simpleString()) for n, t in found]} "
            f"differ from declared {[(n, t.simpleString()) for n, t in expected]}")


def read_table(spark: SparkSession, data_dir: str, name: str, *,
               spec: TableSpec | None = None, strict: bool = False) -> DataFrame:
    """Read one declared table with its declared schema."""
    spec = spec or SPECS[name]
    path = table_path(data_dir, name)
    if strict:
        check_schema(spark, path, spec)
    return spark.read.schema(spec.struct).parquet(path)


class Tables:
    """Lazy, typed access to the tables of one folder: ``db["shop_order"]``.

    Reads are strict by default: a stored table whose columns or types differ
    from the declaration fails at once instead of yielding nulls.
    """

    def __init__(self, spark: SparkSession, data_dir: str, strict: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.strict = strict
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name,
                                           strict=self.strict)
        return self._cache[name]

    def as_dict(self, names) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}
