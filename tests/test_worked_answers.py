"""Reports, gates and streams on small tables, against answers worked out by hand."""

import os
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from small_tables import SHOP, TICKETING, write_tables
from tessera.functions.rules import not_a_time, pad_time
from tessera.operators.integrity import ValidationError, require_valid
from tessera.plans import derived_jobs, shop_reports, ticketing_reports
from tessera.streaming.upsert import UpsertTable


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("small")), SHOP | TICKETING)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_shop_reports(spark, folder):
    def run(name):
        return rows(shop_reports.SHOP_REPORTS[name](spark, folder))

    assert run("customer_count") == [(4,)] and run("inventory_value") == [(D(1700),)]
    assert [float(x) for x in run("product_price_stats")[0]] == [160, 50, 300]
    assert run("products_per_category") == [(2, "Flutes", 3), (1, "Drums", 2), (3, "Harps", 0)]
    assert run("multi_product_categories") == [(2, "Flutes", 3), (1, "Drums", 2)]
    assert [(r[1], r[2], r[3] and float(r[3])) for r in run("category_price_summary")] == [("Drums", 2, 250), ("Flutes", 3, 100), ("Harps", 0, None)]
    assert [r[1] for r in run("category_catalog")] == [101, 102, 105, 103, 104, None]
    assert [(r[0], r[3]) for r in run("customer_spend")] == [(11, D(590)), (12, D(450))]
    assert [r[0] for r in run("above_average_spenders")] == [11]
    assert [r[0] for r in run("products_above_average")] == [102, 101]
    assert [(r[0], r[3]) for r in run("orders_per_customer")] == [(11, 2), (12, 1), (13, 1), (14, 0)]
    assert sorted(r[0] for r in run("orders_with_customers")) == [1, 2, 3, 4]
    assert sorted(rows(derived_jobs.order_totals(spark, folder))) == [(1, D(490)), (2, D(100)), (3, D(450))]


def test_ticketing_reports(spark, folder):
    def run(name):
        return rows(ticketing_reports.TICKETING_REPORTS[name](spark, folder))

    assert run("ticket_availability") == [(1, "Floor", 50, 4, 46), (2, "Stand", 10, 2, 8)]
    assert run("revenue_by_event_type") == [("Concert", D(190)), ("Theatre", D(45))]
    assert run("top_selling_events") == [(1, "Jam", 6), (3, "Solo", 5), (2, "Play", 1)]
    assert run("average_price_by_venue") == [(2, "Dome", D("27.5")), (1, "Barn", D(25))]
    assert run("same_day_multi_event_customers") == [(1, "F1", "L1", date(2026, 7, 1), 2)]


def test_report_runs_count_their_rows(spark, folder):
    shop = dict(rows(shop_reports.shop_reports_run(spark, folder)))
    assert len(shop) == 12 and shop["category_catalog"] == 6 and shop["customer_spend"] == 2
    tickets = dict(rows(ticketing_reports.ticketing_reports_run(spark, folder)))
    assert len(tickets) == 6 and tickets["top_selling_events"] == 3


def test_a_refusal_names_every_violation(spark):
    summary = spark.createDataFrame([(f"table{i}", "unique", i) for i in range(1, 31)], "table_name string, check string, violations long")
    with pytest.raises(ValidationError) as refusal:
        require_valid(summary)
    assert all(f"table{i}.unique={i}" in str(refusal.value) for i in range(1, 31))


def test_a_time_ends_with_its_last_digit(spark):
    times = spark.createDataFrame([("19:00",), ("19:00\n",), ("19:00:00\n",), ("24:00",)], "t string")
    assert rows(times.select(not_a_time("t"), pad_time("t"))) == [
        (False, "19:00:00"), (True, "19:00\n"), (True, "19:00:00\n"), (True, "24:00:00")]


@pytest.mark.parametrize("left", ["_temporary/0/x", "part-0000.parquet"])
def test_a_stop_while_a_snapshot_is_written_loses_no_key(spark, tmp_path, left):
    table = UpsertTable(f"file://{tmp_path}", ["k"], compact_every=2)
    schema = "k long, v long"
    for batch in range(3):
        table.write_batch(spark.createDataFrame([(batch, batch), (9, batch)], schema), batch)
    whole = [(0, 0), (1, 1), (2, 2), (9, 2)]
    frame = spark.createDataFrame([], schema).schema
    assert sorted(rows(table.current(spark, frame))) == whole
    # A folder as a stopped write leaves it: some files, but not the mark of a finished one.
    snapshot = tmp_path / "snapshot" / "batch_id=4" / left
    os.makedirs(snapshot.parent)
    table.write_batch(spark.createDataFrame([(3, 3)], schema), 3)
    spark.range(1).select(F.lit(0).alias("k")).toPandas().to_parquet(snapshot)
    assert sorted(rows(table.current(spark, frame))) == sorted([*whole, (3, 3)])
    table.write_batch(spark.createDataFrame([(4, 4)], schema), 4)
    assert sorted(rows(table.current(spark, frame))) == sorted([*whole, (3, 3), (4, 4)])
    assert (tmp_path / "snapshot" / "batch_id=4" / "_COMPLETE").exists()
