import os
from datetime import datetime
from decimal import Decimal

import pytest

from tessera.plans import load_jobs
from tessera.session import new_run_dir
from tessera.sources import SchemaMismatch, read_table

from table_checks import assert_same_rows, duck_rows, odd_dir

CASES = {
    "shop_load": (load_jobs.shop_load, load_jobs.SHOP_LOAD_SQL),
    "ticketing_load": (load_jobs.ticketing_load, load_jobs.TICKETING_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_load_counts_match_sql(spark, sf001, name):
    job, sql = CASES[name]
    rows = job(spark, sf001).collect()
    for r in rows:
        assert r.rows_read == r.rows_repeated + r.rows_loaded + r.rows_rejected
    assert_same_rows(rows, duck_rows(sql, sf001))


@pytest.mark.parametrize("name", sorted(CASES))
def test_load_counts_match_sql_on_odd_rows(spark, name):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd-row tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), duck_rows(sql, folder))


def test_rerun_into_same_folder_gives_same_tables(spark, sf0001):
    out = new_run_dir(spark, "load-rerun")
    first = load_jobs.ticketing_load(spark, sf0001, out).collect()
    tier_a = spark.read.parquet(f"{out}/ticket_tier.parquet").collect()
    second = load_jobs.ticketing_load(spark, sf0001, out).collect()
    tier_b = spark.read.parquet(f"{out}/ticket_tier.parquet").collect()
    assert sorted(first) == sorted(second)
    assert sorted(tier_a) == sorted(tier_b)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert set(quarantine.columns) == {"row_id", "reasons", "row", "table_name"}


def test_strict_read_refuses_a_wrong_schema(spark, tmp_path):
    path = os.path.join(tmp_path, "shop_category.parquet")
    spark.createDataFrame([(1, "x")], "category_id int, name string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "shop_category", strict=True)


def test_load_rules_on_a_hand_built_case(spark, tmp_path):
    from small_tables import write_tables
    src = str(tmp_path / "raw")
    # made-up customers: 1 and 2 share an email, 3 has none, key 4 is carried by two rows
    customers = [(1, "A", "A", "a@x.example", None, "h"),
                 (2, "B", "B", "a@x.example", None, "h"),
                 (3, "C", "C", None, None, "h"),
                 (4, "D", "D", "d@x.example", None, "h"),
                 (4, "E", "E", "e@x.example", None, "h"),
                 (5, "F", "F", "f@x.example", None, "h"),
                 (5, "F", "F", "f@x.example", None, "h")]
    when, total = datetime(2026, 1, 1), Decimal("1.00")
    orders = [(1, 1, when, "New", "s", total), (2, 2, when, "New", "s", total),
              (3, 5, when, "New", "s", total)]
    write_tables(spark, src, {"shop_customer": customers, "shop_order": orders})
    from tessera.operators.load import load_tables
    from tessera.schema import SHOP_CUSTOMER, SHOP_ORDER
    out = str(tmp_path / "out")
    counts = {c.table_name: c for c in load_tables(spark, src, [SHOP_CUSTOMER, SHOP_ORDER], out)}
    c = counts["shop_customer"]
    assert (c.rows_read, c.rows_repeated, c.rows_loaded, c.rows_rejected) == (7, 1, 2, 4)
    loaded = sorted(r.customer_id for r in spark.read.parquet(f"{out}/shop_customer.parquet")
                    .collect())
    assert loaded == [1, 5]
    reasons = {(r.row_id, tuple(r.reasons)) for r in spark.read.parquet(f"{out}/quarantine")
               .where("table_name = 'shop_customer'").collect()}
    assert reasons == {(2, ("unique: email",)), (3, ("not_null: email not null",)),
                       (4, ("primary_key: repeated",))}
    o = counts["shop_order"]
    assert (o.rows_loaded, o.rows_rejected) == (2, 1)
    order_reasons = {(r.row_id, tuple(r.reasons)) for r in spark.read.parquet(f"{out}/quarantine")
                     .where("table_name = 'shop_order'").collect()}
    # customer 2 lost its email to customer 1, so its order has no loaded parent
    assert order_reasons == {(2, ("foreign_key: customer_id",))}


def test_a_row_losing_two_unique_contests_lists_both(spark, tmp_path):
    from small_tables import write_tables
    from tessera.operators.load import load_tables
    from tessera.schema import TICKET_ACCOUNT
    src = str(tmp_path / "raw")
    day = datetime(2026, 1, 1).date()
    # made-up accounts: 2 repeats both the username and the email of 1
    accounts = [(1, "u", "A", "A", "e@x.example", None, "h", day),
                (2, "u", "B", "B", "e@x.example", None, "h", day)]
    write_tables(spark, src, {"ticket_account": accounts})
    out = str(tmp_path / "out")
    load_tables(spark, src, [TICKET_ACCOUNT], out)
    reasons = {r.row_id: tuple(r.reasons) for r in spark.read.parquet(f"{out}/quarantine")
               .collect()}
    assert reasons == {2: ("unique: username", "unique: email")}


def test_a_rewritten_table_is_checked_again(spark, tmp_path):
    import time

    from tessera.schema import SPECS
    from tessera.sources import Tables
    folder = str(tmp_path)
    path = os.path.join(folder, "shop_category.parquet")
    spark.createDataFrame([(1, "c", None)], SPECS["shop_category"].struct) \
        .write.mode("overwrite").parquet(path)
    assert Tables(spark, folder)["shop_category"].count() == 1
    time.sleep(1.1)
    spark.createDataFrame([(1, "c")], "category_id int, name string") \
        .write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch):
        Tables(spark, folder)["shop_category"]
