"""Changes that are made only when the data allows them, and are refused whole or row by row otherwise.

A refusal always says what stands in the way, so that the rows can be mended
and the change tried again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import integrity, normalize
from tessera.operators.changes import next_id, number_batch
from tessera.plans.normalize_jobs import brand_key_blockers
from tessera.schema import SHOP_PRODUCT_V2, Reference, TableSpec
from tessera.session import shared_dir
from tessera.sources import write_and_reload


@dataclass
class AppendOutcome:
    """Whether a batch was appended, the table afterwards, and the violations by table and check."""

    accepted: bool
    table: DataFrame
    violations: DataFrame


def append_if_valid(db: dict[str, DataFrame], specs: list[TableSpec], table: str, batch: DataFrame,
                    arrival: list[Column], out_dir: str, now: datetime | None = None) -> AppendOutcome:
    """Append ``batch`` to a table if all tables of ``specs`` are valid afterwards.

    They are valid before; only the batch is checked, so the work grows with the batch and not with
    the tables.  The batch comes without ids; see ``number_batch``.  The violations are written to
    ``out_dir/violations.parquet``, and the table with the batch to
    ``out_dir/<table>.parquet``, which a refused batch leaves unwritten.
    """
    spark = batch.sparkSession
    spec = next(s for s in specs if s.name == table)
    start = next_id(db[table], spec).first()[0]
    # Numbering counts, samples and sorts the batch: stored, it is computed once.
    shared_dir(spark)
    numbered = number_batch(db[table], batch.checkpoint(), spec, arrival, now, start)
    violations = write_and_reload(spark, integrity.batch_violations(db, specs, table, numbered, start), f"{out_dir}/violations.parquet")
    if violations.count():
        return AppendOutcome(False, db[table], violations)
    return AppendOutcome(True, write_and_reload(spark, db[table].select(*spec.column_names).unionByName(numbered),
                                                f"{out_dir}/{table}.parquet"), violations)


def append_in_stock(existing: dict[str, DataFrame], new: dict[str, DataFrame], product: DataFrame,
                    out_dir: str) -> DataFrame:
    """Append new order lines or rentals whose product is in stock; return the refused ones.

    ``existing`` and ``new`` hold rows by table name.  A row is accepted if its product is known
    and has stock; where several rows carry a product's id, the largest stock counts.  Quantities
    don't matter and nothing is taken from the stock.  Each table is written to ``out_dir/<name>.parquet``
    with the accepted rows appended.  Result: product_id, table_name, row_id, stock_quantity
    (null for an unknown product).
    """
    stock = product.groupBy("product_id").agg(F.max("stock_quantity").alias("_stock"))
    in_stock = F.coalesce(F.col("_stock") > 0, F.lit(False))
    refused = []
    for name, rows in new.items():
        checked = write_and_reload(rows.sparkSession, rows.join(stock, "product_id", "left").select(*rows.columns, "_stock"),
                                   f"{out_dir}/checked/{name}.parquet")
        write_and_reload(rows.sparkSession, existing[name].unionByName(checked.where(in_stock).drop("_stock")),
                         f"{out_dir}/{name}.parquet")
        refused.append(checked.where(~in_stock).select(
            "product_id", F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("row_id"),
            F.col("_stock").alias("stock_quantity")))
    result = refused[0]
    for r in refused[1:]:
        result = result.unionByName(r)
    return result


#: Products with a brand key that may still be null and refers to nothing.
PRODUCT_WITH_LOOSE_BRAND = replace(
    normalize.make_optional(SHOP_PRODUCT_V2, "brand_id"),
    references=tuple(r for r in SHOP_PRODUCT_V2.references if r.column != "brand_id"))


def require_brand_key(product: DataFrame, brand: DataFrame, out_dir: str) -> TableSpec:
    """The product table's specification, its brand key required and a reference if no product stands in the way.

    The products in the way are written to ``out_dir/blockers.parquet`` with
    the reason; a single one refuses both changes.
    """
    blockers = write_and_reload(product.sparkSession, brand_key_blockers(product, brand), f"{out_dir}/blockers.parquet")
    if blockers.count():
        return PRODUCT_WITH_LOOSE_BRAND
    required = normalize.make_required(PRODUCT_WITH_LOOSE_BRAND, product, "brand_id")
    return normalize.add_reference(required, product, brand, "brand_id", Reference("brand_id", "brand"))


def describe(spec: TableSpec, parents: dict[str, TableSpec]) -> list[tuple[int, str, str, bool, str | None]]:
    """position (from 1), name, type, whether required, and the referenced column of each column."""
    refers_to = {r.column: f"{r.parent}.{parents[r.parent].key}" for r in spec.references}
    return [(i, name, kind.simpleString(), name not in spec.optional, refers_to.get(name))
            for i, (name, kind) in enumerate(spec.columns, 1)]
