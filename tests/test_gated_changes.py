"""Changes that the data allows or refuses, on rows made up for the tests."""

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from small_tables import SHOP, TICKETING
from tessera.operators.integrity import batch_violations, validation_summary
from tessera.plans.gated_changes import append_if_valid, append_in_stock, describe, require_brand_key
from tessera.schema import NORMALIZED_SPECS, SPECS, TICKETING_TABLES


def frame(spark, rows, name):
    return spark.createDataFrame(rows, SPECS[name].struct)


def test_batch_is_appended_or_refused_whole(spark, tmp_path):
    db = {name: frame(spark, rows, name) for name, rows in TICKETING.items()}

    def attempt(rows, name):
        batch = spark.createDataFrame(rows, "customer_id long, ticket_type_id long, quantity int, total_price decimal(10,2), at int")
        return append_if_valid(db, list(TICKETING_TABLES), "ticket_purchase", batch.withColumn("total_price", F.lit(20).cast("decimal(10,2)")),
                               [F.col("at")], str(tmp_path / name), datetime(2027, 1, 1))

    good = attempt([(2, 1, 1, None, 2), (1, 4, 2, None, 1)], "good")
    assert good.accepted and good.violations.count() == 0
    assert [(r.purchase_id, r.customer_id) for r in good.table.where("purchase_id > 5").orderBy("purchase_id").collect()] == [(6, 1), (7, 2)]
    bad = attempt([(2, 1, 1, None, 1), (99, 1, -1, None, 2), (98, 97, 1, None, 3)], "bad")
    assert not bad.accepted and bad.table.count() == 5
    assert {tuple(r) for r in bad.violations.collect()} == {("ticket_purchase", "foreign_key", 3), ("ticket_purchase", "predicate", 1)}
    assert not (tmp_path / "bad" / "ticket_purchase.parquet").exists()


def test_a_batch_is_computed_once(spark, tmp_path):
    db = {name: frame(spark, rows, name) for name, rows in TICKETING.items()}
    computed = spark.sparkContext.accumulator(0)

    def seen(at):
        computed.add(1)
        return at

    batch = (spark.createDataFrame([(2, 1, 1, D(20), 2), (1, 4, 2, D(20), 1), (1, 4, 2, D(20), None)],
                                   "customer_id long, ticket_type_id long, quantity int, total_price decimal(10,2), at int")
             .withColumn("at", F.udf(seen, "int")("at")))
    done = append_if_valid(db, list(TICKETING_TABLES), "ticket_purchase", batch, [F.col("at")], str(tmp_path / "once"), datetime(2027, 1, 1))
    assert done.accepted and done.table.count() == 8 and computed.value == 3


def test_an_empty_batch_on_an_empty_table(spark, tmp_path):
    db = {name: frame(spark, [], name) for name in TICKETING}
    batch = spark.createDataFrame([], "customer_id long, ticket_type_id long, quantity int, total_price decimal(10,2), at int")
    done = append_if_valid(db, list(TICKETING_TABLES), "ticket_purchase", batch, [F.col("at")], str(tmp_path / "empty"), datetime(2027, 1, 1))
    assert done.accepted and done.table.count() == 0


def test_rows_with_smaller_keys_are_not_read_for_new_ones(spark, tmp_path):
    db = {name: frame(spark, rows, name) for name, rows in TICKETING.items()}
    db["ticket_purchase"].write.parquet(str(tmp_path / "purchases"))
    db["ticket_purchase"] = spark.read.schema(SPECS["ticket_purchase"].struct).parquet(str(tmp_path / "purchases"))
    day = datetime(2026, 6, 9)
    batch = frame(spark, [(5, 1, 1, day, 1, D(20)), (6, 1, 1, day, 1, D(20)), (6, 2, 1, day, 1, D(20)), (None, 2, 1, day, 1, D(20))], "ticket_purchase")
    found = batch_violations(db, TICKETING_TABLES, "ticket_purchase", batch, 5)
    assert "GreaterThanOrEqual(purchase_id,5)" in found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {("ticket_purchase", "primary_key", 3), ("ticket_purchase", "not_null", 1)}


def test_only_lines_of_products_in_stock_are_appended(spark, tmp_path):
    name = "shop_order_item"
    new = [(10, 1, 101, 99, None), (11, 1, 102, 1, None), (12, 2, 999, 1, None), (13, 2, None, 1, None), (14, 2, 105, 1, None)]
    refused = append_in_stock({name: frame(spark, SHOP[name], name)}, {name: frame(spark, new, name)},
                              frame(spark, SHOP["shop_product"], "shop_product"), str(tmp_path))
    assert {tuple(r) for r in refused.collect()} == {(102, name, 11, 0), (999, name, 12, None), (None, name, 13, None)}
    assert sorted(r[0] for r in spark.read.parquet(str(tmp_path / f"{name}.parquet")).collect()) == [1, 2, 3, 4, 10, 14]


def test_brand_key_becomes_required_once_nothing_is_in_the_way(spark, tmp_path):
    brand = spark.createDataFrame([(1, "Tam"), (2, "Wind")], "brand_id long, name string")
    for label, keys, reasons in (("clean", [1, 2, 2], []), ("null", [1, None], ["null brand"]), ("unknown", [1, 7], ["unknown brand"])):
        product = spark.createDataFrame([(i, 1, k, "m", None, 1) for i, k in enumerate(keys)],
                                        NORMALIZED_SPECS["shop_product"].struct)
        spec = require_brand_key(product, brand, str(tmp_path / label))
        assert [r.reason for r in spark.read.parquet(str(tmp_path / label / "blockers.parquet")).collect()] == reasons
        column = describe(spec, NORMALIZED_SPECS)[2]
        assert column == (3, "brand_id", "bigint", not reasons, None if reasons else "brand.brand_id")


def test_checking_a_batch_finds_what_checking_all_tables_finds(spark):
    db = {name: frame(spark, rows, name) for name, rows in TICKETING.items()}
    assert validation_summary(db, TICKETING_TABLES).count() == 0
    day = datetime(2026, 1, 1).date()
    # Made-up accounts: taken usernames and emails, a taken id, one id twice, missing and over-long values.
    accounts = [(7, "u1", "A", "A", "new@tickets.example", None, "h", day), (8, "n", "B", "B", "u2@tickets.example", None, "h", day),
                (3, "v", "C", "C", "v@tickets.example", None, "h", day), (9, "w", None, "D" * 101, "w@tickets.example", None, "h", None),
                (10, "x", "E", "E", "x@tickets.example", None, "h", day), (10, "x", "F", "F", "y@tickets.example", None, "h", day)]
    tiers = [(5, 99, "New", -1, 5), (6, 1, "Good", 1, None), (6, 98, "Bad", 1, 1)]
    for name, rows in (("ticket_account", accounts), ("ticket_tier", [(*r[:3], D(r[3]), r[4]) for r in tiers]), ("ticket_venue", [])):
        batch = frame(spark, rows, name)
        got = batch_violations(db, TICKETING_TABLES, name, batch).collect()
        want = validation_summary({**db, name: db[name].unionByName(batch)}, TICKETING_TABLES).collect()
        assert {tuple(r) for r in got} == {tuple(r) for r in want} and bool(got) == bool(rows)
