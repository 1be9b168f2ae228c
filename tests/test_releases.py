"""Tables that change together, also when a write stops midway, and reloads with dependants."""

import pytest
from pyspark.sql import functions as F

from small_tables import SHOP
from tessera.operators.changes import dependants
from tessera.plans.reseed_jobs import truncate_reload
from tessera.schema import SERVICE_TABLES, SHOP_TABLES, SPECS, TICKETING_TABLES
from tessera.sources.releases import current_release, publish

TABLES = SHOP_TABLES + SERVICE_TABLES
DEPENDANTS = ["shop_buy_in", "shop_order", "shop_order_item", "shop_rent", "shop_repair", "shop_setup", "shop_studio_booking"]


def test_readers_never_see_a_mixture(spark, tmp_path):
    folder = f"file://{tmp_path}/db"

    def tables(version, broken=None):
        rows = spark.range(3).withColumn("version", F.lit(version))
        stop = rows.where(F.raise_error(F.lit("stopped")).cast("boolean"))
        return {name: stop if name == broken else rows for name in "abc"}

    def seen():
        return {r.version for name in "abc" for r in spark.read.parquet(f"{current_release(spark, folder)}/{name}.parquet").collect()}

    assert current_release(spark, folder) is None
    with pytest.raises(Exception, match="stopped"):
        publish(spark, tables(0, "c"), folder)
    assert current_release(spark, folder) is None
    publish(spark, tables(1), folder)
    for broken in "abc":
        with pytest.raises(Exception, match="stopped"):
            publish(spark, tables(2, broken), folder)
        assert seen() == {1}
    publish(spark, tables(3), folder)
    assert seen() == {3}


def test_all_dependants_are_found():
    assert dependants("shop_customer", TABLES) == DEPENDANTS
    assert dependants("shop_order", TABLES) == ["shop_order_item"]
    assert dependants("ticket_venue", TICKETING_TABLES) == ["ticket_event", "ticket_purchase", "ticket_tier"]
    assert dependants("shop_setup", TABLES) == []


def test_reload_empties_dependants_and_numbers_from_one(spark, tmp_path):
    db = {s.name: spark.createDataFrame(SHOP.get(s.name, []), s.struct) for s in TABLES}
    batch = spark.createDataFrame([("Zoe", "z", 30), ("Yan", "y", 10), ("Xi", "x", 20)], "first_name string, password_hash string, at int")
    counts = {tuple(r) for r in truncate_reload(db, TABLES, "shop_customer", batch.repartition(3), [F.col("at")], f"file://{tmp_path}").collect()}
    assert {r for r in counts if r[1]} == {("shop_customer", 4, 3, 3), ("shop_category", 3, 3, 3), ("shop_product", 5, 5, 105),
                                           ("shop_order", 4, 0, None), ("shop_order_item", 4, 0, None)}
    assert len(counts) == 10
    release = current_release(spark, f"file://{tmp_path}")
    customers = spark.read.parquet(f"{release}/shop_customer.parquet")
    assert {(r.customer_id, r.first_name, r.email) for r in customers.collect()} == {(1, "Yan", None), (2, "Xi", None), (3, "Zoe", None)}
    for name in DEPENDANTS:
        assert spark.read.parquet(f"{release}/{name}.parquet").schema == SPECS[name].struct
    # A second reload starts from 1 again.
    truncate_reload({n: spark.read.parquet(f"{release}/{n}.parquet") for n in db}, TABLES, "shop_customer", batch.limit(1), [F.col("at")], f"file://{tmp_path}")
    assert current_release(spark, f"file://{tmp_path}") != release
    assert [r[0] for r in spark.read.parquet(f"{current_release(spark, f'file://{tmp_path}')}/shop_customer.parquet").select("customer_id").collect()] == [1]
