"""Text extracts with values that don't fit, made up for the test."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from tessera.plans.text_load_jobs import load_text_extracts
from tessera.schema import TICKET_EVENT, TICKET_PURCHASE
from tessera.sources.releases import current_release
from tessera.sources.text_extracts import extract_path, read_extract, write_extract

NASTY = 'a "b"\n,c\r\n\t\\  \x01;é 😀 \\N null'


def test_every_misfit_is_listed(spark, tmp_path):
    folder, out = f"file://{tmp_path}/text", f"file://{tmp_path}/typed"
    events = [("1", "1", NASTY, "2024-02-29", "19:00", ""), ("2", None, "", "2023-02-29", "24:00:00", None),
              ("3", "9223372036854775808", "x", "2024-04-31", None, "x"), ("x4", "1", None, None, "09:30:00", " ")]
    purchases = [("1", "1", "1", "2024-12-31 23:59:59.123456", "2147483647", "99999999.99"),
                 ("2", "1", "1", "2024-11-31 10:00:00.000000", "2147483648", "100000000.00"), ("2", "1", "1", "2024-11-31 10:00:00.000000", "2147483648", "100000000.00"),
                 ("3", "1", "1", "soon", "2.5", "1,5"), ("4", None, None, None, None, None), ("5", "-1", "1", "2024-01-01 00:00:00", "-7", "-0.05")]
    for spec, rows in ((TICKET_EVENT, events), (TICKET_PURCHASE, purchases)):
        write_extract(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in spec.column_names)), folder, spec.name)
    got = load_text_extracts(spark, folder, [TICKET_EVENT, TICKET_PURCHASE], out).collect()
    event, purchase = "ticket_event", "ticket_purchase"
    assert len(got) == 11 and {tuple(r) for r in got} == {
        (event, 2, "event_date", "2023-02-29"), (event, 2, "event_time", "24:00:00"), (event, 3, "venue_id", "9223372036854775808"),
        (event, 3, "event_date", "2024-04-31"), (event, None, "event_id", "x4"),
        (purchase, 2, "purchase_date", "2024-11-31 10:00:00.000000"), (purchase, 2, "quantity", "2147483648"), (purchase, 2, "total_price", "100000000.00"),
        (purchase, 3, "purchase_date", "soon"), (purchase, 3, "quantity", "2.5"), (purchase, 3, "total_price", "1,5")}

    def stored(name):
        return spark.read.parquet(f"{current_release(spark, out)}/{name}.parquet")

    assert [tuple(r) for r in stored(event).collect()] == [(1, 1, NASTY, date(2024, 2, 29), "19:00", "")]
    assert stored(purchase).schema == TICKET_PURCHASE.struct
    assert {tuple(r) for r in stored(purchase).collect()} == {
        (1, 1, 1, datetime(2024, 12, 31, 23, 59, 59, 123456), 2147483647, D("99999999.99")), (4, None, None, None, None, None),
        (5, -1, 1, datetime(2024, 1, 1), -7, D("-0.05"))}
    rejected = {r.event_id: r for r in stored(f"rejected_{event}").collect()}
    assert set(rejected) == {"2", "3", "x4"} and tuple(rejected["2"])[:6] == events[1] and rejected["x4"].event_type == " "
    assert stored(f"rejected_{purchase}").count() == 3


def test_a_broken_line_fails_the_read(spark, tmp_path):
    folder = f"{tmp_path}/text"
    (tmp_path / "text").mkdir()
    with open(extract_path(folder, "ticket_event"), "w") as f:
        f.write('{"event_id": "1"}\n{"event_id": "2"\n')
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_extract(spark, folder, TICKET_EVENT).collect()
