"""Folder listings through Hadoop's file systems, so that every storage Spark reads works alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    found, system = _path(spark, path)
    return system.exists(found) and system.getFileStatus(found).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    found, system = _path(spark, path)
    return system.exists(found)


def names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if there is no such folder."""
    found, system = _path(spark, path)
    return [s.getPath().getName() for s in system.listStatus(found)] if system.exists(found) else []


#: Name of the file that says a folder is complete; Spark doesn't read it as data.
_COMPLETE = "_COMPLETE"


def mark_complete(spark: SparkSession, path: str) -> None:
    """Say that all files of a folder are written.

    Unlike the success marks of Hadoop's writers, this can't be switched off.
    """
    mark, system = _path(spark, f"{path}/{_COMPLETE}")
    system.create(mark, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/{_COMPLETE}")
