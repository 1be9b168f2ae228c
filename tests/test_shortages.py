"""Running totals over split groups, oversold tiers and rentals beyond stock."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal as D
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_root, duck_rows
from tessera.operators.running import running_totals
from tessera.plans import shortage_jobs
from tessera.reports.shortages import OVERSOLD_PURCHASES_SQL, oversold_purchases, rentals_beyond_stock
from tessera.schema import SPECS

DAY = datetime(2026, 3, 1)


@pytest.fixture()
def many_partitions(spark):
    """Keep small shuffles in all their partitions, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def test_a_large_group_is_split(spark, many_partitions):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.randrange(-5, 9)) for i in range(5000)]
    got = running_totals(spark.createDataFrame(rows, "g int, i int, v int"), "g", [F.col("i")], F.col("v"), "total").withColumn("task", F.spark_partition_id())
    want = set()
    for g in (1, 2, 3):
        part = [r for r in rows if r[0] == g]
        want |= {(*r, total) for r, total in zip(part, accumulate(r[2] for r in part), strict=True)}
    got = got.collect()
    assert {tuple(r)[:4] for r in got if r.g} == want
    assert len({r.task for r in got if r.g == 1}) > 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_oversold_purchases_match_sql(spark, many_partitions, folder):
    folder = f"{data_root()}/{folder}"
    assert_same_rows(shortage_jobs.oversold_purchases(spark, folder).collect(), duck_rows(OVERSOLD_PURCHASES_SQL, folder))


def test_first_come_first_served(spark):
    tiers = [(1, 1, "A", D(5), 10), (2, 1, "B", D(5), None), (3, 1, "C", D(5), 4), (4, 1, "D", D(5), 0)]
    sold = [(1, 1, 4, 3), (2, 1, 9, 2), (3, 1, 4, 1), (4, 1, 2, None), (5, 1, 0, 1), (6, 2, 99, 1), (7, 3, 4, 1), (8, 4, 1, 1), (9, 8, 99, 1), (3, 1, 4, 1)]
    purchases = [(i, 1, tier, day and DAY + timedelta(day), n, D(1)) for i, tier, n, day in sold]
    frames = [spark.createDataFrame(rows, SPECS[name].struct) for name, rows in (("ticket_tier", tiers), ("ticket_purchase", purchases))]
    # Tier 1 serves purchases 3, 2, 1 and the undated 4: the second one gets 6 of its 9 tickets.
    assert {tuple(r) for r in oversold_purchases(*frames).collect()} == {(2, 1, 9, 3), (1, 1, 4, 4), (4, 1, 2, 2), (8, 4, 1, 1)}


def stretches(rents, stock):
    """Try every moment of every product."""
    found = set()
    for product, items in stock.items():
        mine = [(a, b) for p, a, b, status in rents if p == product and status != "Cancelled" and a and b and b > a]
        moments = sorted({t for pair in mine for t in pair})
        start, most = None, 0
        for t in moments:
            missing = sum(a <= t < b for a, b in mine) - max(items, 0)
            if missing > 0:
                start, most = start or t, max(most, missing)
            elif start:
                found.add((product, start, t, most))
                start, most = None, 0
    return found


def test_rentals_are_swept_by_product(spark, many_partitions):
    rng = random.Random(2)
    stock = {1: 2, 2: 0, 3: -4, 4: 9, 5: 1}
    rents = []
    for _ in range(900):
        start = None if rng.random() < 0.02 else DAY + timedelta(hours=rng.randrange(3000))
        end = None if rng.random() < 0.05 else (start or DAY) + timedelta(hours=rng.randrange(-2, 9))
        rents.append((rng.choice([1, 1, 1, 2, 3, 4, 5, 77]), start, end, rng.choice(["Active", "Returned", "Cancelled", "cancelled", None])))
    rent = spark.createDataFrame([(i, 1, p, a, 1, b, s, None, None, None) for i, (p, a, b, s) in enumerate(rents)], SPECS["shop_rent"].struct)
    product = spark.createDataFrame([(p, 1, "b", "m", None, n) for p, n in stock.items()], SPECS["shop_product"].struct)
    got = rentals_beyond_stock(rent, product).collect()
    want = stretches(rents, stock)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 100


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rentals_of_a_shop(spark, folder):
    folder = f"{data_root()}/{folder}"
    rents = duck_rows("SELECT product_id, pick_up_date, return_date, status FROM shop_rent", folder)
    by_product = defaultdict(list)
    for r in rents:
        by_product[r[0]].append(r)
    stock = dict(duck_rows("SELECT product_id, stock_quantity FROM shop_product", folder))
    want = set().union(*(stretches(rows, {p: stock[p]}) for p, rows in by_product.items() if p in stock))
    assert {tuple(r) for r in shortage_jobs.rentals_beyond_stock(spark, folder).collect()} == want
