import os

import pytest
from pyspark.sql import functions as F

from tessera.schema import TICKET_PURCHASE
from tessera.session import new_run_dir
from tessera.sources import read_table
from tessera.streaming import sales

from table_checks import assert_same_rows, duck_rows, odd_dir

CASES = {
    "ticket_sales_stream": (sales.ticket_sales_stream, sales.TICKET_SALES_STREAM_SQL),
    "daily_sales_by_event_type_stream": (sales.daily_sales_by_event_type_stream,
                                         sales.DAILY_SALES_BY_EVENT_TYPE_STREAM_SQL),
    "order_totals_stream": (sales.order_totals_stream, sales.ORDER_TOTALS_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_sql(spark, name):
    folder = odd_dir()
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), duck_rows(sql, folder))


def test_restart_neither_loses_nor_double_counts(spark, sf0001):
    purchases = read_table(spark, sf0001, "ticket_purchase")
    work = new_run_dir(spark, "stream-restart")
    source = f"{work}/source"
    first = purchases.where(F.col("purchase_id") % 3 != 0)
    # Redelivered copies of already-seen purchases arrive with the later files.
    second = purchases.where(F.col("purchase_id") % 3 == 0).unionByName(
        purchases.where(F.col("purchase_id") % 5 == 0))
    first.repartition(2).write.mode("append").parquet(source)
    table_dir, ckpt = f"{work}/table", f"{work}/checkpoint"

    def run():
        stream = sales.read_stream(spark, source, TICKET_PURCHASE, max_files_per_trigger=1)
        job = sales.start(sales.ticket_sales(stream), ["ticket_type_id"],
                          sales.TICKET_SALES_SCHEMA, table_dir, ckpt)
        job.query.awaitTermination()
        return job

    run()
    second.repartition(3).write.mode("append").parquet(source)
    job = run()
    got = job.result(spark).collect()
    expected = sales.ticket_sales(purchases).collect()
    assert_same_rows(got, expected)
    assert os.path.isdir(f"{table_dir}/log")


def test_compacted_table_reads_the_same(spark, sf0001):
    purchases = read_table(spark, sf0001, "ticket_purchase")
    work = new_run_dir(spark, "stream-compact")
    source = f"{work}/source"
    purchases.repartition(4).write.parquet(source)
    stream = sales.read_stream(spark, source, TICKET_PURCHASE, max_files_per_trigger=1)
    job = sales.start(sales.ticket_sales(stream), ["ticket_type_id"], sales.TICKET_SALES_SCHEMA,
                      f"{work}/table", f"{work}/checkpoint", compact_every=2)
    job.query.awaitTermination()
    assert os.path.isdir(f"{work}/table/snapshot")
    assert_same_rows(job.result(spark).collect(), sales.ticket_sales(purchases).collect())


def test_late_rows_update_their_own_day(spark):
    from datetime import datetime
    from decimal import Decimal as D
    from tessera.schema import TICKET_EVENT, TICKET_TIER
    work = new_run_dir(spark, "stream-late")
    source = f"{work}/source"
    tier = spark.createDataFrame([(1, 1, "R", D("1.00"), 10)], TICKET_TIER.struct)
    event = spark.createDataFrame([(1, 1, "E", None, None, "Concert")], TICKET_EVENT.struct)
    early = [(1, 1, 1, datetime(2026, 5, 1, 10), 1, D("1.00")),
             (2, 1, 1, datetime(2026, 5, 2, 10), 2, D("2.00"))]
    late = [(3, 1, 1, datetime(2026, 5, 1, 23), 4, D("4.00")),   # older than row 2
            (2, 1, 1, datetime(2026, 5, 2, 10), 2, D("2.00"))]   # redelivered copy
    spark.createDataFrame(early, TICKET_PURCHASE.struct).coalesce(1).write.parquet(source)

    def run():
        stream = sales.read_stream(spark, source, TICKET_PURCHASE)
        job = sales.start(sales.daily_sales_by_event_type(stream, tier, event),
                          ["purchase_day", "event_type"], sales.DAILY_SALES_SCHEMA,
                          f"{work}/table", f"{work}/checkpoint")
        job.query.awaitTermination()
        return job

    run()
    spark.createDataFrame(late, TICKET_PURCHASE.struct).coalesce(1).write.mode("append") \
        .parquet(source)
    got = sorted(tuple(r) for r in run().result(spark).collect())
    assert [(str(d), t, n, r) for d, t, n, r in got] == [
        ("2026-05-01", "Concert", 5, D("5.00")), ("2026-05-02", "Concert", 2, D("2.00"))]
