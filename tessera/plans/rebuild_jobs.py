"""The complete shop database from raw extracts, in its normalized schema and kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.operators import integrity
from tessera.operators.ids import assign_ids
from tessera.operators.load import load_tables
from tessera.operators.merge import merged_keys, point_to_kept
from tessera.operators.sync import CHANGES, row_changes
from tessera.plans.derived_jobs import register_views
from tessera.plans.normalize_jobs import normalized_tables
from tessera.schema import (
    DERIVED_COLUMNS,
    NORMALIZED_TABLES,
    SERVICE_TABLES,
    SHOP_BUY_IN,
    SHOP_PRODUCT,
    SHOP_TABLES,
    SPECS,
    TableSpec,
    without_rules_on,
)
from tessera.session import new_run_dir
from tessera.sources import Tables, read_table, write_and_reload
from tessera.sources.releases import current_release, publish, read_release

FINAL_TABLES = NORMALIZED_TABLES + SERVICE_TABLES


def shop_rebuild(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the complete normalized shop database, services included, from the raw extracts.

    Rows that break a rule go to ``loaded/quarantine``; stored derived values have no rules, as they are dropped.
    Categories of one name become one.  The eleven tables are published in ``out_dir`` as one release, but only if they
    keep every rule of the final schema, and the views of derived values are registered over them.
    Returns table_name, row_count, column_count and rows_rejected.
    """
    out_dir = out_dir or new_run_dir(spark, "shop-rebuild")
    specs = [without_rules_on(s, DERIVED_COLUMNS.get(s.name, ())) for s in SHOP_TABLES + SERVICE_TABLES]
    rejected = {c.table_name: c.rows_rejected for c in load_tables(spark, data_dir, specs, f"{out_dir}/loaded")}
    db = {s.name: read_table(spark, f"{out_dir}/loaded", s.name) for s in specs}
    merged = merged_keys(db["shop_category"], "category_id", F.col("name"))
    db["shop_category"] = db["shop_category"].join(merged, "category_id", "left_anti").select(*db["shop_category"].columns)
    db["shop_product"] = point_to_kept(db["shop_product"], "category_id", merged)
    tables = {**normalized_tables(db), **{s.name: db[s.name] for s in SERVICE_TABLES}}
    release = publish(spark, tables, out_dir, lambda stored: integrity.require_valid(integrity.validation_summary(stored, FINAL_TABLES)))
    stored = read_release(spark, {name: df.schema for name, df in tables.items()}, release)
    register_views(stored)
    return spark.createDataFrame([(name, df.count(), len(df.columns), rejected.get(name, 0)) for name, df in stored.items()],
                                 "table_name string, row_count long, column_count int, rows_rejected long")


def sync_tables(spark: SparkSession, new: dict[str, DataFrame], folder: str) -> DataFrame:
    """Bring the tables of a folder to the state of a later load, and report what changed.

    The folder's current release is compared with ``new`` by each table's key; a first sync inserts all rows.  Unless nothing
    changed, the new state is published as one release, with the changed rows of each table (``changes_<name>``).
    Returns table_name, rows_inserted, rows_updated, rows_deleted and rows_unchanged.
    """
    release = current_release(spark, folder)
    # Of a table without rows Spark knows that it is empty, and needs no join.
    old = (read_release(spark, {name: SPECS[name].struct for name in new}, release) if release
           else {name: df.limit(0) for name, df in new.items()})
    log = new_run_dir(spark, "sync")
    counts = {name: Observation() for name in new}
    changes = {name: write_and_reload(spark, row_changes(old[name], df, SPECS[name].key, counts[name]), f"{log}/{name}.parquet")
               for name, df in new.items()}
    rows = [(name, *(found.get[kind] for kind in (*CHANGES, "unchanged"))) for name, found in counts.items()]
    if any(any(r[1:4]) for r in rows):
        publish(spark, {**new, **{f"changes_{name}": df for name, df in changes.items()}}, folder)
    return spark.createDataFrame(rows, "table_name string, rows_inserted long, rows_updated long, rows_deleted long, rows_unchanged long")


def shop_sync(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load an extract of the shop tables and bring those in ``out_dir`` up to date with it."""
    loaded = new_run_dir(spark, "sync-load")
    load_tables(spark, data_dir, SHOP_TABLES, loaded)
    return sync_tables(spark, Tables(spark, loaded).as_dict([s.name for s in SHOP_TABLES]), out_dir)


def _next_id(df: DataFrame, spec: TableSpec) -> F.Column:
    return df.agg(F.coalesce(F.max(spec.key), F.lit(0))).scalar()


def buy_in_intake(product: DataFrame, buy_in: DataFrame, batch: DataFrame, arrival: str, out_dir: str) -> DataFrame:
    """Register used instruments bought from customers: a new product for each, and a buy-in that refers to it.

    ``batch`` has the buy-in's columns without ids, the product's category_id, brand and model, and ``arrival``, which
    orders the new ids; they follow the largest ones of both tables.  A new product costs the selling price, and one
    is in stock.  Both tables are published in ``out_dir`` as one release, so no buy-in is ever without its
    product.  Returns the new buy_in_id and product_id with customer_id, category_id, brand, model and price.
    """
    spark = batch.sparkSession
    numbered = (assign_ids(batch, [F.col(arrival)], name="_nth").withColumns({
        "buy_in_id": F.col("_nth") + _next_id(buy_in, SHOP_BUY_IN), "product_id": F.col("_nth") + _next_id(product, SHOP_PRODUCT),
        "price": F.col("selling_price"), "stock_quantity": F.lit(1)}))
    taken_in = numbered.select("buy_in_id", "product_id", "customer_id", "category_id", "brand", "model", "price")
    release = publish(spark, {
        "shop_product": product.unionByName(numbered.select(*product.columns)),
        "shop_buy_in": buy_in.unionByName(numbered.select(*buy_in.columns)), "taken_in": taken_in}, out_dir)
    return read_release(spark, {"taken_in": taken_in.schema}, release)["taken_in"]
