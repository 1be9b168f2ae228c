"""Tables that change together: readers see all of them as before or all of them as after.

A release is a folder ``<folder>/release=<n>`` with one Parquet table each.  It counts once
it is marked complete, which happens after its last table was written; until then, and after a
stop midway, readers go on with the release before.  One writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tessera.parallel import run_all
from tessera.sources.files import is_complete, mark_complete, names
from tessera.sources.sinks import write_table

_PREFIX = "release="


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of all releases, newest first, complete or not."""
    return sorted((int(n.removeprefix(_PREFIX)) for n in names(spark, folder) if n.startswith(_PREFIX)), reverse=True)


def current_release(spark: SparkSession, folder: str) -> str | None:
    """The folder of the newest complete release; None if there is none."""
    paths = (f"{folder}/{_PREFIX}{n}" for n in _numbers(spark, folder))
    return next((path for path in paths if is_complete(spark, path)), None)


def publish(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
            check: Callable[[dict[str, DataFrame]], None] | None = None) -> str:
    """Write the tables as a new release and return its folder.

    Tables may be derived from those of the current release, which stays as it is.  ``check`` gets the
    stored tables; if it raises, the release doesn't count.
    """
    path = f"{folder}/{_PREFIX}{max(_numbers(spark, folder), default=0) + 1}"
    run_all({name: (lambda name=name, df=df: write_table(df, f"{path}/{name}.parquet")) for name, df in tables.items()})
    if check:
        check(read_release(spark, {name: df.schema for name, df in tables.items()}, path))
    mark_complete(spark, path)
    return path


def read_release(spark: SparkSession, schemas: dict[str, StructType], path: str) -> dict[str, DataFrame]:
    """Tables of a release, by name, with the given schemas."""
    return {name: spark.read.schema(schema).parquet(f"{path}/{name}.parquet") for name, schema in schemas.items()}
