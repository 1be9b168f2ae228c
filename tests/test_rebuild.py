"""The normalized shop database, syncs and intakes, on a few made-up rows and on the test tables."""

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from small_tables import SHOP, write_tables
from table_checks import data_root
from tessera.plans.load_jobs import shop_load
from tessera.plans.rebuild_jobs import buy_in_intake, shop_rebuild, shop_sync
from tessera.schema import SPECS
from tessera.sources.releases import current_release

DAY = datetime(2026, 5, 9)
SHOP_NAMES = [n for n in SPECS if n.startswith("shop_")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuild_of_a_dirty_shop_keeps_all_rules(spark, folder):
    folder = f"{data_root()}/{folder}"
    got = {r.table_name: r for r in shop_rebuild(spark, folder).collect()}  # fails if the result breaks a rule
    loaded = {r.table_name: r for r in shop_load(spark, folder).collect()}
    assert len(got) == 11 and all(got[n].row_count == loaded[n].rows_loaded for n in ("shop_customer", "shop_product"))
    assert got["shop_order"].row_count >= loaded["shop_order"].rows_loaded and got["shop_order"].column_count == 5
    assert spark.table("order_totals").count() > 0


def test_categories_of_one_name_become_one(spark, tmp_path):
    tables = {**{n: [] for n in SHOP_NAMES}, **SHOP, "shop_category": [*SHOP["shop_category"], (7, "Drums", None), (8, "Drums ", None)],
              "shop_product": [*SHOP["shop_product"], (106, 7, "Tam", "T9", D(9), 1), (107, 8, None, "T8", D(9), 1)],
              "shop_order": [(i, 11, DAY, "Paid", "s", total) for i, total in ((1, None), (2, D(-4)))], "shop_order_item": []}
    out = f"file://{tmp_path}/out"
    got = {r.table_name: tuple(r)[1:] for r in shop_rebuild(spark, write_tables(spark, str(tmp_path / "raw"), tables), out).collect()}
    # Orders lose their stored totals, so that a bad total rejects none; a product without a brand is rejected.
    assert got["shop_category"] == (4, 3, 0) and got["shop_product"] == (6, 6, 1) and got["shop_order"] == (2, 5, 0) and got["brand"] == (3, 2, 0)
    products = {r.product_id: r.category_id for r in spark.read.parquet(f"{current_release(spark, out)}/shop_product.parquet").collect()}
    assert products[106] == 1 and set(products) == {101, 102, 103, 104, 105, 106}


def test_sync_brings_tables_up_to_date(spark, tmp_path):
    later = {**{n: [] for n in SHOP_NAMES}, **SHOP, "shop_customer": [*SHOP["shop_customer"][:3], (15, "Ed", "Q", "ed@shop.example", "1", "h")],
             "shop_order": [(*r[:3], "Shipped" if r[0] == 2 else r[3], *r[4:]) for r in SHOP["shop_order"]]}
    out = f"file://{tmp_path}/db"

    def sync(tables, name):
        return {r.table_name: tuple(r)[1:] for r in shop_sync(spark, write_tables(spark, str(tmp_path / name), tables), out).collect()}

    first = sync({**{n: [] for n in SHOP_NAMES}, **SHOP}, "first")
    assert first["shop_customer"] == (4, 0, 0, 0) and first["shop_rent"] == (0, 0, 0, 0)
    second = sync(later, "second")
    assert second["shop_customer"] == (1, 0, 1, 3) and second["shop_order"] == (0, 1, 0, 3) and second["shop_product"] == (0, 0, 0, 5)
    release = current_release(spark, out)
    change = spark.read.parquet(f"{release}/changes_shop_order.parquet").first()
    assert (change.change, change.before.status, change.after.status) == ("updated", "Paid", "Shipped")
    assert sorted(r[0] for r in spark.read.parquet(f"{release}/shop_customer.parquet").collect()) == [11, 12, 13, 15]
    again = sync(later, "again")
    assert all(r[:3] == (0, 0, 0) for r in again.values()) and current_release(spark, out) == release


def test_every_instrument_taken_in_is_a_new_product(spark, tmp_path):
    product = spark.createDataFrame(SHOP["shop_product"], SPECS["shop_product"].struct)
    buy_in = spark.createDataFrame([(4, 11, 105, "Good", "Sold", D(5), D(9), D(4), True)], SPECS["shop_buy_in"].struct)
    batch = spark.createDataFrame([(12, "Fair", "Accepted", D(1), D(3), 1, "Tam", "Old", 9), (13, "Good", "Rejected", D(2), D(8), 2, None, "Older", 2)],
                                  "customer_id long, condition string, status string, buy_in_price decimal(10,2), selling_price decimal(10,2), "
                                  "category_id long, brand string, model string, at int").withColumns({"total_profit": F.lit(None).cast("decimal(10,2)"), "is_sold": F.lit(False)})
    out = f"file://{tmp_path}/db"
    assert {tuple(r) for r in buy_in_intake(product, buy_in, batch, "at", out).collect()} == {
        (5, 106, 13, 2, None, "Older", D(8)), (6, 107, 12, 1, "Tam", "Old", D(3))}
    release = current_release(spark, out)
    stored = {r.product_id: r for r in spark.read.parquet(f"{release}/shop_product.parquet").collect()}
    assert len(stored) == 7 and (stored[107].price, stored[107].stock_quantity) == (D(3), 1)
    assert {(r.buy_in_id, r.product_id, r.status) for r in spark.read.parquet(f"{release}/shop_buy_in.parquet").collect()} == {
        (4, 105, "Sold"), (5, 106, "Rejected"), (6, 107, "Accepted")}
