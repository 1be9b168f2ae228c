"""Edge cases: empty tables, namesakes, ties, nulls, planted faults, skewed ids."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tessera.operators import changes, integrity, normalize
from tessera.operators.ids import assign_ids
from tessera.plans import shop_reports, ticketing_reports
from tessera.reports import ticketing
from tessera.schema import (
    SHOP_BUY_IN,
    SHOP_CUSTOMER,
    SHOP_ORDER,
    SHOP_PRODUCT,
    SPECS,
    TICKET_EVENT,
)

from table_checks import odd_dir
from small_tables import write_empty_tables


def df(spark, table, rows):
    return spark.createDataFrame(rows, SPECS[table].struct)


def test_empty_tables(spark, tmp_path):
    folder = write_empty_tables(spark, str(tmp_path))
    assert [tuple(r) for r in shop_reports.customer_count(spark, folder).collect()] == [(0,)]
    assert [tuple(r) for r in shop_reports.product_price_stats(spark, folder).collect()] == [
        (None, None, None)]
    assert [tuple(r) for r in shop_reports.inventory_value(spark, folder).collect()] == [(None,)]
    for job in (shop_reports.customer_spend, shop_reports.products_above_average,
                shop_reports.above_average_spenders, ticketing_reports.top_selling_events,
                ticketing_reports.average_price_by_venue):
        assert job(spark, folder).count() == 0


def test_top_k_ties_keep_the_lower_ids(spark):
    event = df(spark, "ticket_event", [(i, 1, f"E{i}", date(2026, 1, 1), None, "Concert")
                                       for i in range(1, 15)])
    tier = df(spark, "ticket_tier", [(i, i, "Regular", D("1.00"), 10) for i in range(1, 15)])
    purchase = df(spark, "ticket_purchase",
                  [(i, 1, i, None, 5 if i in (13, 14) else 1, D("1.00")) for i in range(1, 15)])
    top = [r[0] for r in ticketing.top_selling_events(event, tier, purchase, k=10).collect()]
    assert top == [13, 14, 1, 2, 3, 4, 5, 6, 7, 8]


def test_oversold_unsold_and_missing_links(spark):
    venue = df(spark, "ticket_venue", [(1, "V", "L", 10), (2, "Empty", "L", 10)])
    event = df(spark, "ticket_event", [(1, 1, "A", date(2026, 1, 1), None, "Concert"),
                                       (2, 1, "B", date(2026, 1, 1), None, "Talk")])
    tier = df(spark, "ticket_tier", [(1, 1, "Regular", D("0.01"), 2),
                                     (2, 1, "Late", D("0.02"), None)])
    purchase = df(spark, "ticket_purchase", [(1, 1, 1, None, 3, D("0.03")),
                                             (2, 1, 1, None, 1, D("0.01")),
                                             (3, 1, 99, None, 1, D("5.00"))])
    avail = [tuple(r) for r in ticketing.ticket_availability(tier, purchase, 1).collect()]
    assert avail == [(2, "Late", None, 0, None), (1, "Regular", 2, 4, -2)]
    revenue = dict(tuple(r) for r in ticketing.revenue_by_event_type(event, tier, purchase)
                   .collect())
    assert revenue == {"Concert": D("0.04"), "Talk": D("0.00")}
    tickets = {r[0]: r[2] for r in ticketing.top_selling_events(event, tier, purchase).collect()}
    assert tickets == {1: 4, 2: 0}
    # mean of 0.01 and 0.02 is 0.015: a half cent rounds away from zero
    prices = [tuple(r) for r in ticketing.average_price_by_venue(venue, event, tier).collect()]
    assert prices == [(1, "V", D("0.02"))]


def test_two_purchases_for_one_event_are_one_event(spark):
    account = df(spark, "ticket_account", [(1, "u", "F", "L", "e", None, "h", None)])
    event = df(spark, "ticket_event", [(1, 1, "A", date(2026, 1, 1), None, "X"),
                                       (2, 1, "B", date(2026, 1, 2), None, "X")])
    tier = df(spark, "ticket_tier", [(1, 1, "R", D("1.00"), 1), (2, 1, "V", D("1.00"), 1),
                                     (3, 2, "R", D("1.00"), 1)])
    purchase = df(spark, "ticket_purchase", [(1, 1, 1, None, 1, D("1.00")),
                                             (2, 1, 2, None, 1, D("1.00")),
                                             (3, 1, 3, None, 1, D("1.00"))])
    assert ticketing.same_day_multi_event_customers(account, purchase, tier, event).count() == 0


def test_each_planted_fault_is_found_exactly(spark):
    product = df(spark, "shop_product", [
        (1, 1, "A", "m", D("10.00"), 1),
        (2, 1, "A", "m", D("0.00"), 1),           # price > 0
        (3, 1, "A", "m", None, -1),               # null price passes; stock >= 0 fails
        (4, 1, "B" * 101, None, D("1.00"), 0),     # brand too long; model missing
    ])
    order = df(spark, "shop_order", [(1, 1, None, "paid", "s", D("1.00")),
                                     (2, 1, None, None, "s", D("1.00"))])
    buy_in = df(spark, "shop_buy_in", [(1, 1, 1, "Good", "Sold", D("1.00"), D("2.00"), None, None)])
    db = {"shop_product": product, "shop_order": order, "shop_buy_in": buy_in}
    specs = [SHOP_PRODUCT, SHOP_ORDER, SHOP_BUY_IN]
    pred = sorted(tuple(r) for r in integrity.predicate_violations(db, specs).collect())
    assert pred == [("shop_product", 2, "price > 0"), ("shop_product", 3, "stock_quantity >= 0")]
    nulls = sorted(tuple(r) for r in integrity.not_null_violations(db, specs).collect())
    assert nulls == [("shop_buy_in", 1, "is_sold"), ("shop_buy_in", 1, "total_profit"),
                     ("shop_order", 1, "order_date"), ("shop_order", 2, "order_date"),
                     ("shop_order", 2, "status"), ("shop_product", 3, "price"),
                     ("shop_product", 4, "model")]
    enums = [tuple(r) for r in integrity.enum_violations(db, specs).collect()]
    assert enums == [("shop_order", 1, "status", "paid")]
    bounds = [tuple(r) for r in integrity.type_bound_violations(db, specs).collect()]
    assert bounds == [("shop_product", 4, "brand", "length > 100")]


def test_time_of_day_rule(spark):
    event = df(spark, "ticket_event", [(i, 1, "E", date(2026, 1, 1), t, "X") for i, t in
                                       enumerate(["19:00", "19:00:00", "24:00", "9:00", None,
                                                  "23:59:59", "12:60", "ab"], start=1)])
    bad = sorted(r[1] for r in integrity.type_bound_violations(
        {"ticket_event": event}, [TICKET_EVENT]).collect())
    assert bad == [3, 4, 7, 8]


def test_nulls_in_unique_sets_never_collide(spark):
    customer = df(spark, "shop_customer", [(1, "A", "A", None, None, "h"),
                                           (2, "B", "B", None, None, "h"),
                                           (3, "C", "C", "x@y", None, "h"),
                                           (4, "D", "D", "x@y", None, "h"),
                                           (5, "E", "E", "X@y", None, "h")])
    found = [tuple(r) for r in integrity.unique_violations({"shop_customer": customer},
                                                           [SHOP_CUSTOMER]).collect()]
    assert found == [("shop_customer", "email", "x@y", 2)]


def test_null_conditions_keep_rows(spark):
    venue = df(spark, "ticket_venue", [(1, None, "L", 1), (2, "V", "L", 1)])
    assert changes.delete_where(venue, F.col("name") == "V").count() == 1
    updated = changes.update_where(venue, F.col("name") == "V", {"capacity": 9})
    assert sorted(tuple(r) for r in updated.select("venue_id", "capacity").collect()) == [
        (1, 1), (2, 9)]


def test_one_brand_for_many_products_and_lossless_keys(spark):
    product = df(spark, "shop_product", [(1, 1, "Korvane", "a", D("1.00"), 1),
                                         (2, 1, "Korvane", "b", D("1.00"), 1),
                                         (3, 1, "KORVANE", "c", D("1.00"), 1),
                                         (4, 1, None, "d", D("1.00"), 1)])
    brand = normalize.extract_dimension(product, "brand", "brand_id")
    assert [tuple(r) for r in brand.orderBy("brand_id").collect()] == [(1, "KORVANE"),
                                                                       (2, "Korvane")]
    keyed = normalize.swap_in_key(product, brand, "brand", "brand_id")
    assert sorted((r[0], r[2]) for r in keyed.collect()) == [(1, 2), (2, 2), (3, 1), (4, None)]


def test_update_from_refuses_repeated_source_keys(spark):
    venue = df(spark, "ticket_venue", [(1, "A", "L", 1), (2, "B", "L", 1)])
    source = spark.createDataFrame([(1, 5), (1, 6)], "venue_id bigint, capacity int")
    with pytest.raises(changes.DuplicateSourceKey):
        changes.update_from(venue, source, ["venue_id"], {"capacity": "capacity"})
    good = spark.createDataFrame([(2, 7)], "venue_id bigint, capacity int")
    got = changes.update_from(venue, good, ["venue_id"], {"capacity": "capacity"})
    assert got.columns == venue.columns
    assert sorted(tuple(r) for r in got.select("venue_id", "capacity").collect()) == [(1, 1),
                                                                                      (2, 7)]


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(i, datetime(2026, 1, 1 + (i * 7) % 28) if i % 3 else None) for i in range(500)]
    # one hot date: a third of all rows share it
    rows += [(1000 + i, datetime(2026, 2, 1)) for i in range(250)]
    base = spark.createDataFrame(rows, "purchase_id bigint, purchase_date timestamp_ntz")
    order = [F.asc_nulls_last("purchase_date"), F.asc("purchase_id")]
    results = []
    for parts in (1, 3, 8):
        numbered = assign_ids(base.repartition(parts), order, start=10, partitions=parts)
        results.append(sorted(tuple(r) for r in numbered.select("purchase_id", "new_id")
                              .collect()))
    assert results[0] == results[1] == results[2]
    ids = [r[1] for r in results[0]]
    assert sorted(ids) == list(range(10, 10 + len(rows)))


def test_defaults_use_one_clock_and_keep_explicit_values(spark):
    order = df(spark, "shop_order", [(1, 1, None, None, "s", None),
                                     (2, 1, datetime(2026, 1, 1), "Paid", "s", D("1.00"))])
    now = datetime(2027, 1, 1)
    got = sorted(tuple(r) for r in changes.fill_defaults(order, SHOP_ORDER, now).collect())
    assert got[0][2:4] == (now, "New") and got[0][5] is None
    assert got[1][2:4] == (datetime(2026, 1, 1), "Paid")


def test_validation_gate_refuses_dirty_tables(spark):
    product = df(spark, "shop_product", [(1, 1, "A", "m", D("-1.00"), 1)])
    category = df(spark, "shop_category", [(1, "c", None)])
    db = {"shop_product": product, "shop_category": category}
    summary = integrity.validation_summary(db, [SPECS["shop_category"], SHOP_PRODUCT])
    with pytest.raises(integrity.ValidationError):
        integrity.require_valid(summary)


def test_tighten_and_reference_only_after_checking_rows(spark):
    from tessera.schema import BRAND, SHOP_PRODUCT_V2, Reference
    product = spark.createDataFrame([(1, 1, 1, "m", D("1.00"), 1), (2, 1, None, "m", D("1.00"), 1)],
                                    SHOP_PRODUCT_V2.struct)
    brand = spark.createDataFrame([(1, "A")], BRAND.struct)
    loose = normalize.make_optional(SHOP_PRODUCT_V2, "brand_id")
    assert "brand_id" in loose.optional
    with pytest.raises(integrity.ValidationError):
        normalize.make_required(loose, product, "brand_id")
    tight = normalize.make_required(loose, product.where(F.col("product_id") == 1), "brand_id")
    assert "brand_id" not in tight.optional
    ref = Reference("brand_id", "brand")
    bare = normalize.add_reference(
        normalize.make_optional(SHOP_PRODUCT, "brand"), product, brand, "brand_id", ref)
    assert ref in bare.references
    orphan = product.withColumn("brand_id", F.lit(7).cast("bigint"))
    with pytest.raises(integrity.ValidationError):
        normalize.add_reference(SHOP_PRODUCT, orphan, brand, "brand_id", ref)


def test_gated_write_refuses_and_writes_nothing(spark, tmp_path):
    from tessera.plans.integrity_jobs import write_if_valid
    category = df(spark, "shop_category", [(1, "c", None), (1, "d", None)])
    with pytest.raises(integrity.ValidationError):
        write_if_valid(spark, {"shop_category": category}, [SPECS["shop_category"]],
                       str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    clean = df(spark, "shop_category", [(1, "c", None)])
    written = write_if_valid(spark, {"shop_category": clean}, [SPECS["shop_category"]],
                             str(tmp_path / "ok"))
    assert written["shop_category"].count() == 1


def test_literal_rows_convert_text_like_sql_literals(spark):
    from tessera.sources import literal_rows
    event = literal_rows(spark, TICKET_EVENT, [
        {"event_id": 1, "venue_id": 2, "name": "Gig", "event_date": "2026-10-20",
         "event_time": "19:00", "event_type": "Concert"},
        {"event_id": 2, "venue_id": 2, "name": "Talk", "event_date": date(2026, 10, 21),
         "event_time": None, "event_type": "Talk"}])
    assert [tuple(r) for r in event.collect()] == [
        (1, 2, "Gig", date(2026, 10, 20), "19:00:00", "Concert"),
        (2, 2, "Talk", date(2026, 10, 21), None, "Talk")]
    order = literal_rows(spark, SHOP_ORDER, [{"order_id": 1, "customer_id": 1,
                                              "total_amount": "12.50"}])
    assert order.columns == ["order_id", "customer_id", "total_amount"]
    assert order.first().total_amount == D("12.50")
    with pytest.raises(Exception):
        literal_rows(spark, SHOP_ORDER, [{"order_id": "x"}]).collect()


def test_session_clock_is_bound_once(spark):
    order = df(spark, "shop_order", [(i, 1, None, None, "s", None) for i in range(50)])
    filled = changes.fill_defaults(order.repartition(5), SHOP_ORDER)
    stamps = {r.order_date for r in filled.collect()}
    assert len(stamps) == 1
    assert stamps == {r.order_date for r in filled.collect()}


def test_copy_removal_equals_distinct(spark):
    from tessera.operators.dedup import drop_exact_copies
    folder = odd_dir()
    for table in ("ticket_purchase", "shop_order_item", "shop_customer", "ticket_event"):
        raw = spark.read.schema(SPECS[table].struct).parquet(f"{folder}/{table}.parquet")
        assert drop_exact_copies(raw).exceptAll(raw.distinct()).count() == 0
        assert raw.distinct().exceptAll(drop_exact_copies(raw)).count() == 0
    # made-up rows: copies, a repeated key with different rows, null keys with copies
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "d"), (None, "e"),
            (3, None), (3, None)]
    small = spark.createDataFrame(rows, "k bigint, v string")
    got = sorted(drop_exact_copies(small).collect(), key=str)
    assert got == sorted(small.distinct().collect(), key=str)
