"""Integrity check jobs over the twelve shop and ticketing tables.

Each job returns the violations of one kind of rule; ``validate_database``
returns the counts per table and check, and is the gate for writes.

The reference SQL texts are built from the same declared specs, so they
state each check in plain SQL over tables registered under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import integrity
from tessera.schema import ALL_TABLES, SHOP_ORDER_ITEM, SHOP_PRODUCT, SHOP_RENT, SPECS
from tessera.sources import Tables, write_tables


def _db(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return Tables(spark, data_dir).as_dict([s.name for s in ALL_TABLES])


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values in required columns."""
    return integrity.not_null_violations(_db(spark, data_dir), ALL_TABLES)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that are null or carried by several rows."""
    return integrity.primary_key_violations(_db(spark, data_dir), ALL_TABLES)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of unique column sets carried by several rows."""
    return integrity.unique_violations(_db(spark, data_dir), ALL_TABLES)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """References that point to no parent row."""
    return integrity.foreign_key_violations(_db(spark, data_dir), ALL_TABLES)


def predicate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a check rule on signs or date order."""
    return integrity.predicate_violations(_db(spark, data_dir), ALL_TABLES)


def enum_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and condition values outside their label lists."""
    return integrity.enum_violations(_db(spark, data_dir), ALL_TABLES)


def type_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over-long text and event times that are not times of day."""
    return integrity.type_bound_violations(_db(spark, data_dir), ALL_TABLES)


def stock_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and rentals of products with zero stock."""
    db = Tables(spark, data_dir)
    return integrity.stock_violations(db["shop_order_item"], db["shop_rent"], db["shop_product"])


def validate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per table and check; empty when valid."""
    return integrity.validation_summary(_db(spark, data_dir), ALL_TABLES)


def write_if_valid(spark: SparkSession, db: dict[str, DataFrame], specs, out_dir: str,
                   parents=None) -> dict[str, DataFrame]:
    """Write the tables only when their validation summary is empty.

    Raises ``ValidationError`` naming the violations otherwise; nothing is
    written then.
    """
    integrity.require_valid(integrity.validation_summary(db, specs, parents))
    return write_tables(spark, db, out_dir)


# ---------------------------------------------------------------- reference SQL

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def not_null_sql(specs) -> str:
    return "SELECT DISTINCT * FROM (\n" + _sql_union([
        f"SELECT {_lit(s.name)} AS table_name, {s.key} AS row_id, {_lit(c)} AS column_name "
        f"FROM {s.name} WHERE {c} IS NULL"
        for s in specs for c in s.required]) + "\n) v"


def predicate_sql(specs) -> str:
    return "SELECT DISTINCT * FROM (\n" + _sql_union([
        f"SELECT {_lit(s.name)} AS table_name, {s.key} AS row_id, {_lit(r)} AS rule "
        f"FROM {s.name} WHERE NOT ({r})"
        for s in specs for r in s.checks]) + "\n) v"


def enum_sql(specs) -> str:
    return "SELECT DISTINCT * FROM (\n" + _sql_union([
        f"SELECT {_lit(s.name)} AS table_name, {s.key} AS row_id, {_lit(c)} AS column_name, "
        f"{c} AS value FROM {s.name} "
        f"WHERE {c} NOT IN ({', '.join(_lit(x) for x in labels)})"
        for s in specs for c, labels in s.enums]) + "\n) v"


def type_bound_sql(specs) -> str:
    return "SELECT DISTINCT * FROM (\n" + _sql_union(
        [f"SELECT {_lit(s.name)} AS table_name, {s.key} AS row_id, {_lit(c)} AS column_name, "
         f"{_lit(f'length > {n}')} AS rule FROM {s.name} WHERE length({c}) > {n}"
         for s in specs for c, n in s.lengths]
        + [f"SELECT {_lit(s.name)} AS table_name, {s.key} AS row_id, {_lit(c)} AS column_name, "
           f"'not a time' AS rule FROM {s.name} WHERE {c} IS NOT NULL AND NOT regexp_full_match("
           f"{c}, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')"
           for s in specs for c in s.time_of_day]) + "\n) v"


def primary_key_sql(specs) -> str:
    return _sql_union([
        f"SELECT {_lit(s.name)} AS table_name, {s.key} AS key_value, COUNT(*) AS occurrences "
        f"FROM {s.name} GROUP BY {s.key} HAVING {s.key} IS NULL OR COUNT(*) > 1"
        for s in specs])


def unique_sql(specs) -> str:
    return _sql_union([
        f"SELECT {_lit(s.name)} AS table_name, {_lit(','.join(cols))} AS column_names, "
        f"concat_ws(',', {', '.join(f'CAST({c} AS VARCHAR)' for c in cols)}) AS value, "
        f"COUNT(*) AS occurrences FROM {s.name} "
        f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} "
        f"GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"
        for s in specs for cols in s.unique])


def foreign_key_sql(specs, parents=None) -> str:
    parents = parents or SPECS
    return "SELECT DISTINCT * FROM (\n" + _sql_union([
        f"SELECT {_lit(s.name)} AS table_name, c.{s.key} AS row_id, "
        f"{_lit(r.column)} AS column_name, c.{r.column} AS missing_value "
        f"FROM {s.name} c WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {r.parent} p WHERE p.{parents[r.parent].key} = c.{r.column})"
        for s in specs for r in s.references]) + "\n) v"


def validation_sql(specs, parents=None) -> str:
    checks = (("not_null", not_null_sql(specs)), ("primary_key", primary_key_sql(specs)),
              ("unique", unique_sql(specs)), ("foreign_key", foreign_key_sql(specs, parents)),
              ("predicate", predicate_sql(specs)), ("enum", enum_sql(specs)),
              ("type_bound", type_bound_sql(specs)))
    return _sql_union([
        f"SELECT table_name, {_lit(check)} AS \"check\", COUNT(*) AS violations "
        f"FROM ({sql}) x GROUP BY table_name"
        for check, sql in checks if sql.strip() not in ("", "SELECT DISTINCT * FROM (\n\n) v")])


NOT_NULL_VIOLATIONS_SQL = not_null_sql(ALL_TABLES)
PREDICATE_VIOLATIONS_SQL = predicate_sql(ALL_TABLES)
ENUM_VIOLATIONS_SQL = enum_sql(ALL_TABLES)
TYPE_BOUND_VIOLATIONS_SQL = type_bound_sql(ALL_TABLES)
PRIMARY_KEY_VIOLATIONS_SQL = primary_key_sql(ALL_TABLES)
UNIQUE_VIOLATIONS_SQL = unique_sql(ALL_TABLES)
FOREIGN_KEY_VIOLATIONS_SQL = foreign_key_sql(ALL_TABLES)
VALIDATE_DATABASE_SQL = validation_sql(ALL_TABLES)

STOCK_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (\n" + _sql_union([
    f"SELECT {_lit(s.name)} AS table_name, t.{s.key} AS row_id, t.product_id "
    f"FROM {s.name} t WHERE t.product_id IN "
    f"(SELECT product_id FROM {SHOP_PRODUCT.name} WHERE stock_quantity = 0)"
    for s in (SHOP_ORDER_ITEM, SHOP_RENT)]) + "\n) v"
