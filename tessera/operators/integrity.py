"""Table-scale integrity checks.

Parquet tables do not enforce keys, references or check rules, so every rule
of the declared schema is checked as a query that returns the violating
rows.  Checks never stop at the first fault; an empty result means the rule
holds.

* Row rules (required columns, check predicates, enum labels, length limits
  and time-of-day text) are evaluated together in one scan per table: each
  row yields an array of the rules it breaks, which is exploded, so only
  violations leave the scan.
* Key and unique checks of whole tables shuffle the key columns alone into
  partitions of a bounded number of rows, and group within them.
* Reference checks first reduce the child to its *distinct* reference values
  (collapsing hot values before any shuffle), find and store the values no parent
  has, and only then join those back to the child rows carrying them.  They are
  few as a rule, so the child rows stay where they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.rules import (
    breaks_check,
    is_missing,
    not_a_time,
    outside_labels,
    too_long,
)
from tessera.operators.ids import PARTITION_ROWS
from tessera.parallel import run_all
from tessera.schema import TableSpec
from tessera.session import new_run_dir
from tessera.sources import write_and_reload

NOT_NULL = "not_null"
PREDICATE = "predicate"
ENUM = "enum"
TYPE_BOUND = "type_bound"
ROW_KINDS = (NOT_NULL, PREDICATE, ENUM, TYPE_BOUND)


class ValidationError(RuntimeError):
    """Raised when a write gated on validation meets violations."""


@dataclass(frozen=True)
class RowRule:
    kind: str
    column: str | None
    rule: str
    fails: Column
    value: Column | None = None


def row_rules(spec: TableSpec, kinds=ROW_KINDS) -> list[RowRule]:
    """The declared per-row rules of a table, of the requested kinds."""
    rules: list[RowRule] = []
    if NOT_NULL in kinds:
        rules += [RowRule(NOT_NULL, c, "not null", is_missing(c)) for c in spec.required]
    if PREDICATE in kinds:
        rules += [RowRule(PREDICATE, None, r, breaks_check(r)) for r in spec.checks]
    if ENUM in kinds:
        rules += [RowRule(ENUM, c, "in (" + ", ".join(labels) + ")",
                          outside_labels(c, labels), F.col(c))
                  for c, labels in spec.enums]
    if TYPE_BOUND in kinds:
        rules += [RowRule(TYPE_BOUND, c, f"length > {n}", too_long(c, n))
                  for c, n in spec.lengths]
        rules += [RowRule(TYPE_BOUND, c, "not a time", not_a_time(c)) for c in spec.time_of_day]
    return rules


VIOLATION_FIELDS = "kind string, column_name string, rule string, value string"


def broken_rules(rules: list[RowRule]) -> Column:
    """Array with one (kind, column_name, rule, value) struct per rule; null where the
    row keeps the rule."""
    if not rules:
        return F.array().cast(f"array<struct<{VIOLATION_FIELDS}>>")
    return F.array(*[F.when(r.fails, F.struct(
        F.lit(r.kind).alias("kind"),
        F.lit(r.column).cast("string").alias("column_name"),
        F.lit(r.rule).alias("rule"),
        (r.value if r.value is not None else F.lit(None)).cast("string").alias("value")))
        for r in rules])


def reason_text(rule: RowRule) -> str:
    return f"{rule.kind}: " + " ".join(p for p in (rule.column, rule.rule) if p)


def broken_rule_reasons(rules: list[RowRule]) -> Column:
    """Array of the reasons (text) for the rules a row breaks; empty if none."""
    if not rules:
        return F.array().cast("array<string>")
    flagged = F.array(*[F.when(r.fails, F.lit(reason_text(r))) for r in rules])
    return F.array_except(flagged, F.array(F.lit(None).cast("string")))


def row_violations(df: DataFrame, spec: TableSpec, kinds=ROW_KINDS) -> DataFrame:
    """One row per (row, broken rule): table_name, row_id, kind, column_name, rule, value.

    Rows that keep all rules leave first; of the others the rule array is exploded and the
    kept rules (nulls) filtered out.  All steps stay inside whole-stage code generation.
    """
    rules = row_rules(spec, kinds)
    if not rules:
        return df.sparkSession.createDataFrame(
            [], f"table_name string, row_id bigint, {VIOLATION_FIELDS}")
    return (df.where(reduce(or_, (r.fails for r in rules)))
            .select(F.col(spec.key).alias("row_id"),
                      F.explode(broken_rules(rules)).alias("v"))
            .where(F.col("v").isNotNull())
            .select(F.lit(spec.name).alias("table_name"), "row_id", "v.*"))


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for df in frames[1:]:
        result = result.unionByName(df)
    return result


def _all_row_violations(db: dict[str, DataFrame], specs, kinds) -> DataFrame:
    return _union([row_violations(db[s.name], s, kinds) for s in specs])


def not_null_violations(db: dict[str, DataFrame], specs) -> DataFrame:
    return (_all_row_violations(db, specs, (NOT_NULL,))
            .select("table_name", "row_id", "column_name").distinct())


def predicate_violations(db: dict[str, DataFrame], specs) -> DataFrame:
    return (_all_row_violations(db, specs, (PREDICATE,))
            .select("table_name", "row_id", "rule").distinct())


def enum_violations(db: dict[str, DataFrame], specs) -> DataFrame:
    return (_all_row_violations(db, specs, (ENUM,))
            .select("table_name", "row_id", "column_name", "value").distinct())


def type_bound_violations(db: dict[str, DataFrame], specs) -> DataFrame:
    return (_all_row_violations(db, specs, (TYPE_BOUND,))
            .select("table_name", "row_id", "column_name", "rule").distinct())


def _in_parts(df: DataFrame, *columns: str) -> DataFrame:
    """The columns' rows, equal ones in one partition, in partitions of about PARTITION_ROWS rows.

    Nearly every key is distinct, so grouping keeps a row in memory for each row of its partition.  Adaptive execution would size
    partitions by their compressed bytes, which may hold any number of keys.
    """
    rows = df.select(*columns)
    return rows.repartition(max(1, -(-rows.count() // PARTITION_ROWS)), *columns)


def key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Key values that are null or carried by several rows, with their row counts."""
    key = spec.key
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col(key).isNull() | (F.col("occurrences") > 1))
            .select(F.lit(spec.name).alias("table_name"), F.col(key).alias("key_value"),
                    "occurrences"))


def primary_key_violations(db: dict[str, DataFrame], specs) -> DataFrame:
    return _union([key_violations(_in_parts(db[s.name], s.key), s) for s in specs])


def unique_set_violations(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Values of a unique column set carried by several rows; nulls never collide."""
    return (df.dropna(subset=list(columns))
            .groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"),
                    F.lit(",".join(columns)).alias("column_names"),
                    F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("value"),
                    "occurrences"))


def unique_violations(db: dict[str, DataFrame], specs) -> DataFrame:
    frames = [unique_set_violations(_in_parts(db[s.name].dropna(subset=list(cols)), *cols), s.name, cols)
              for s in specs for cols in s.unique]
    if not frames:
        return _empty_unique(db)
    return _union(frames)


def _empty_unique(db) -> DataFrame:
    spark = next(iter(db.values())).sparkSession
    return spark.createDataFrame(
        [], "table_name string, column_names string, value string, occurrences bigint")


def missing_references(child: DataFrame, column: str, parent: DataFrame,
                       parent_key: str) -> DataFrame:
    """Distinct non-null reference values of ``child.column`` that no parent row has.

    They are stored, so that a join with them is planned by their true size.
    """
    values = child.select(F.col(column).alias("ref")).where(F.col("ref").isNotNull()).distinct()
    missing = values.join(parent.select(F.col(parent_key).alias("ref")), "ref", "left_anti")
    return write_and_reload(child.sparkSession, missing, new_run_dir(child.sparkSession, "missing"))


def reference_violations(child: DataFrame, spec: TableSpec, column: str, parent: DataFrame,
                         parent_key: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent key."""
    missing = missing_references(child, column, parent, parent_key)
    return (child.select(F.col(spec.key).alias("row_id"), F.col(column).alias("ref"))
            .join(missing, "ref", "left_semi")
            .select(F.lit(spec.name).alias("table_name"), "row_id",
                    F.lit(column).alias("column_name"), F.col("ref").alias("missing_value"))
            .distinct())


def foreign_key_violations(db: dict[str, DataFrame], specs, parents=None) -> DataFrame:
    """Every declared reference of every table in ``specs``."""
    parents = parents or {s.name: s for s in specs}
    frames = list(run_all({
        (spec.name, ref.column): (lambda spec=spec, ref=ref: reference_violations(
            db[spec.name], spec, ref.column, db[ref.parent], parents[ref.parent].key))
        for spec in specs for ref in spec.references}).values())
    if not frames:
        spark = next(iter(db.values())).sparkSession
        return spark.createDataFrame(
            [], "table_name string, row_id bigint, column_name string, missing_value bigint")
    return _union(frames)


def stock_violations(item: DataFrame, rent: DataFrame, product: DataFrame) -> DataFrame:
    """Order lines and rentals of products whose stock is exactly zero."""
    empty = product.where(F.col("stock_quantity") == 0).select("product_id")
    frames = []
    for name, df, key in (("shop_order_item", item, "order_item_id"),
                          ("shop_rent", rent, "rent_id")):
        frames.append(df.join(empty, "product_id", "left_semi")
                      .select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
                              "product_id")
                      .distinct())
    return _union(frames)


def validation_summary(db: dict[str, DataFrame], specs, parents=None) -> DataFrame:
    """Violation counts per table and check; empty when the database is valid.

    The four row-rule checks share one scan per table.  Each count equals the
    number of rows the corresponding check reports.
    """
    return _union([_row_counts(db, specs), _counts("primary_key", primary_key_violations(db, specs)),
                   _counts("unique", unique_violations(db, specs)),
                   _counts("foreign_key", foreign_key_violations(db, specs, parents))])


def _row_counts(db: dict[str, DataFrame], specs) -> DataFrame:
    return (_all_row_violations(db, specs, ROW_KINDS)
            .select("table_name", "row_id", "kind", "column_name", "rule",
                    F.when(F.col("kind") == ENUM, F.col("value")).alias("value"))
            .distinct()
            .groupBy("table_name", F.col("kind").alias("check"))
            .agg(F.count(F.lit(1)).alias("violations")))


def _counts(check: str, violations: DataFrame) -> DataFrame:
    return (violations.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
            .select("table_name", F.lit(check).alias("check"), "violations"))


def batch_violations(db: dict[str, DataFrame], specs, table: str, batch: DataFrame, least_key: int | None = None) -> DataFrame:
    """What ``validation_summary`` would find if ``batch`` were appended to ``table``.

    The tables of ``db`` keep all rules already, so only the batch's rows are checked: on their own, against the
    rows of the table that carry the same keys or unique values, and against the parents they refer to.
    Where no key of the batch is below ``least_key``, rows with smaller ones aren't read to compare keys.
    """
    spec = next(s for s in specs if s.name == table)
    same_keys = db[table] if least_key is None else db[table].where(F.col(spec.key) >= least_key)

    def touched(columns: list[str], existing: DataFrame = db[table]) -> DataFrame:
        values = batch.select(*columns).distinct()
        return existing.select(*columns).join(values, columns, "left_semi").unionByName(batch.select(*columns))

    frames = [_row_counts({table: batch}, [spec]),
              _counts("primary_key", key_violations(touched([spec.key], same_keys), spec)),
              _counts("foreign_key", foreign_key_violations({**db, table: batch}, [spec], {s.name: s for s in specs}))]
    frames += [_counts("unique", _union([unique_set_violations(touched(list(c)), table, c) for c in spec.unique]))] if spec.unique else []
    return _union(frames)


def require_valid(summary: DataFrame) -> None:
    """Gate for writes: raise ``ValidationError`` if the summary has any row."""
    found = summary.collect()  # a row per table and check at most
    if found:
        detail = ", ".join(f"{r['table_name']}.{r['check']}={r['violations']}" for r in found)
        raise ValidationError(f"write refused, violations found: {detail}")
