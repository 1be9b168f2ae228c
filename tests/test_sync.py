"""Changes between two states of a table, on a few made-up rows."""

from pyspark.sql import Observation

from small_tables import SHOP, write_tables
from tessera.operators.load import load_tables
from tessera.operators.sync import row_changes
from tessera.plans.rebuild_jobs import sync_tables
from tessera.schema import SHOP_CATEGORY, SHOP_CUSTOMER

STATE = "id long, name string"


def test_changes_are_counted_as_they_are_found(spark):
    old = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (4, "d"), (None, "n")], STATE)
    new = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (5, None), (6, "f"), (None, "n")], STATE)
    counts = Observation()
    changes = {(r.change, r.id) for r in row_changes(old, new, "id", counts).collect()}
    # A row without a key is never the same row.
    assert changes == {("updated", 3), ("deleted", 4), ("inserted", 5), ("inserted", 6), ("inserted", None), ("deleted", None)}
    assert counts.get == {"inserted": 3, "updated": 1, "deleted": 2, "unchanged": 2}


def _jobs(spark, run):
    """The number of Spark jobs that ``run`` starts in this thread."""
    sc = spark.sparkContext
    sc.setJobGroup("counted", "counted")
    try:
        run()
        return len(sc.statusTracker().getJobIdsForGroup("counted"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_a_first_sync_only_stores_rows(spark, tmp_path):
    spark.createDataFrame(SHOP["shop_category"], SHOP_CATEGORY.struct).coalesce(1).write.parquet(f"{tmp_path}/new")
    new = {"shop_category": spark.read.schema(SHOP_CATEGORY.struct).parquet(f"{tmp_path}/new")}
    plan = row_changes(new["shop_category"].limit(0), new["shop_category"], "category_id")._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan
    results = []
    # The changes are stored; nothing is read again to count them.
    assert _jobs(spark, lambda: results.append(sync_tables(spark, new, f"file://{tmp_path}/db"))) <= 3
    assert [tuple(r) for r in results[0].collect()] == [("shop_category", 3, 0, 0, 0)]


def test_loads_count_repeated_and_rejected_rows(spark, tmp_path):
    rows = [(1, "A", "B", "a@shop.example", None, "h")] * 2 + [(2, None, "B", "b@shop.example", None, "h"), (None, "C", "D", "c@shop.example", None, "h")]
    folder = write_tables(spark, str(tmp_path / "raw"), {"shop_customer": rows, "shop_category": []})
    customer, category = load_tables(spark, folder, [SHOP_CUSTOMER, SHOP_CATEGORY], f"file://{tmp_path}/out")
    assert (customer.rows_read, customer.rows_repeated, customer.rows_loaded, customer.rows_rejected) == (4, 1, 1, 2)
    assert (category.rows_read, category.rows_repeated, category.rows_loaded, category.rows_rejected) == (0, 0, 0, 0)
