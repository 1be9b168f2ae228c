"""Studio bookings against deciding them one by one."""

import random
from datetime import datetime, timedelta

import pytest

from small_tables import write_tables
from table_checks import data_root, duck_rows
from tessera.plans.service_jobs import studio_double_bookings

DAY = datetime(2026, 3, 1)


def one_by_one(rows):
    kept, refused = [], set()
    for i, customer, start, status, hours, *_ in sorted(rows):
        if status == "Cancelled" or start is None or not hours or hours < 1:
            continue
        end = start + timedelta(hours=hours)
        kept.append((i, start, end, customer))
        if any(s < end and e > start for _, s, e, _ in kept[:-1]):
            refused.add((i, customer, start, end))
            kept.pop()
    return {(i, customer, min(k for k, s, e, _ in kept if s < end and e > start)) for i, customer, start, end in refused}


@pytest.mark.parametrize("days", [3, 60])
def test_first_booked_first_served(spark, tmp_path, days):
    rng = random.Random(days)
    rows = [(i, rng.randrange(9), None if i % 50 == 0 else DAY + timedelta(minutes=20 * rng.randrange(72 * days)),
             rng.choice(["Booked", "Booked", None, "cancelled", "Cancelled"]), rng.choice([0, 1, 1, 2, 3, 30, None]), None) for i in range(1, 500)]
    rng.shuffle(rows)
    want = one_by_one(rows)
    got = studio_double_bookings(spark, write_tables(spark, str(tmp_path), {"shop_studio_booking": rows})).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20


def test_bookings_of_a_shop(spark):
    folder = f"{data_root()}/sf0.01"
    rows = duck_rows("SELECT * FROM shop_studio_booking", folder)
    assert {tuple(r) for r in studio_double_bookings(spark, folder).collect()} == one_by_one(rows)
