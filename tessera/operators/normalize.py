"""Normalization: lookup-table extraction, column changes, dependency tests and
reconciliation of stored derived values.

Moving a repeated text column into a keyed lookup table, dropping stored
derived values and tightening columns are the steps of a migration to third
normal form.  Dependency tests check declared functional dependencies
against the data: the data can refute a dependency, never prove it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ids import assign_ids
from tessera.operators.integrity import ValidationError, reference_violations
from tessera.schema import Reference, TableSpec


def extract_dimension(df: DataFrame, column: str, id_name: str,
                      name: str = "name") -> DataFrame:
    """A keyed lookup table of the distinct non-null values of ``column``.

    Keys run 1, 2, 3 ... in ascending code-point order of the value (Spark
    compares strings by their UTF-8 bytes, which orders code points), so the
    numbering depends only on the set of values.
    """
    values = df.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
    return assign_ids(values, [F.asc(name)], start=1, name=id_name).select(id_name, name)


def swap_in_key(df: DataFrame, dimension: DataFrame, column: str, id_name: str,
                name: str = "name", position: int | None = None) -> DataFrame:
    """Replace text ``column`` by the dimension's key; a null text gets a null key.

    The key takes the text column's place unless ``position`` says otherwise.
    """
    keys = dimension.select(F.col(name).alias("_value"), F.col(id_name).alias("_key"))
    joined = df.join(keys, df[column] == keys["_value"], "left")
    names = [c for c in df.columns if c != column]
    at = df.columns.index(column) if position is None else position
    names.insert(at, id_name)
    return joined.withColumnRenamed("_key", id_name).select(*names)


def add_column(df: DataFrame, name: str, data_type: T.DataType) -> DataFrame:
    """Append a nullable column holding null in every row."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def drop_columns(df: DataFrame, columns) -> DataFrame:
    return df.drop(*columns)


@dataclass(frozen=True)
class Dependency:
    """A declared functional dependency ``lhs -> rhs`` of one table."""

    table: str
    lhs: tuple[str, ...]
    rhs: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.table}: {', '.join(self.lhs)} -> {', '.join(self.rhs)}"


def dependency_violations(df: DataFrame, lhs, rhs, count_name: str = "rhs_count") -> DataFrame:
    """Left-hand values carrying more than one distinct right-hand combination.

    Values compare exactly and null is a value of its own on both sides:
    a null left-hand side forms its own group, and a struct of right-hand
    columns is never null itself, so a null inside it is counted as a value.
    """
    combination = F.struct(*[F.col(c) for c in rhs])
    return (df.groupBy(*lhs)
            .agg(F.count_distinct(combination).alias(count_name))
            .where(F.col(count_name) > 1))


def normal_form_audit(db: dict[str, DataFrame], dependencies: list[Dependency]) -> DataFrame:
    """For each dependency: whether the data refutes it, and in how many groups."""
    frames = []
    for dep in dependencies:
        groups = dependency_violations(db[dep.table], dep.lhs, dep.rhs)
        frames.append(groups.agg(F.count(F.lit(1)).alias("violating_groups"))
                      .select(F.lit(dep.name).alias("dependency"),
                              (F.col("violating_groups") == 0).alias("holds"),
                              "violating_groups"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def differs(stored: Column, recomputed: Column) -> Column:
    """True unless the two values are equal or both null."""
    return ~stored.eqNullSafe(recomputed)


def name_collisions(df: DataFrame, key: str, column: str) -> DataFrame:
    """Non-null values of ``column`` carried by several rows, with their key range."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("count"), F.min(key).alias("min_key"),
                 F.max(key).alias("max_key"))
            .where(F.col("count") > 1))


def make_required(spec: TableSpec, df: DataFrame, column: str) -> TableSpec:
    """The spec with ``column`` required, after checking no stored row is null there."""
    if df.where(F.col(column).isNull()).limit(1).count() > 0:
        raise ValidationError(f"{spec.name}.{column} holds nulls; it cannot be made required")
    return replace(spec, optional=tuple(c for c in spec.optional if c != column))


def make_optional(spec: TableSpec, column: str) -> TableSpec:
    """The spec with ``column`` allowed to be null; nothing to check."""
    if column in spec.optional:
        return spec
    return replace(spec, optional=spec.optional + (column,))


def add_reference(spec: TableSpec, child: DataFrame, parent: DataFrame, parent_key: str,
                  reference: Reference) -> TableSpec:
    """The spec with a new reference, after checking every non-null value has a parent."""
    broken = reference_violations(child, spec, reference.column, parent, parent_key)
    if broken.limit(1).count() > 0:
        raise ValidationError(
            f"{spec.name}.{reference.column} has values without a {reference.parent} row")
    return replace(spec, references=spec.references + (reference,))
