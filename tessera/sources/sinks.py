"""Table sinks.

Every write goes to a path of its own and never to a path the plan still
reads, so a failed job leaves its inputs untouched, and a rerun overwrites
its own earlier, possibly partial, output with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Create or replace a Parquet table at ``path``; safe to rerun."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and return the stored table.

    Reading it back cuts the lineage: later steps start from the stored
    files instead of recomputing (and possibly re-evaluating clocks or ids).
    """
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_tables(spark: SparkSession, tables: dict[str, DataFrame],
                 out_dir: str) -> dict[str, DataFrame]:
    """Write several tables under ``out_dir/<name>.parquet`` and reload them."""
    return {name: write_and_reload(spark, df, f"{out_dir.rstrip('/')}/{name}.parquet")
            for name, df in tables.items()}
