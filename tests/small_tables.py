"""A small shop and a small ticket office, made up for the tests so that every answer can be worked out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal as D

from tessera.schema import SPECS

SHOP = {
    "shop_customer": [(11, "Ada", "Moss", "ada@shop.example", None, "h"), (12, "Ben", "Noor", "ben@shop.example", None, "h"),
                      (13, "Cy", "Orr", "cy@shop.example", None, "h"), (14, "Di", "Park", "di@shop.example", None, "h")],
    "shop_category": [(1, "Drums", None), (2, "Flutes", None), (3, "Harps", None)],
    "shop_product": [(101, 1, "Tam", "T1", D(200), 4), (102, 1, "Tam", "T2", D(300), 0), (103, 2, "Wind", "W1", D(50), 10),
                     (104, 2, "Wind", "W2", D(150), 2), (105, 2, "Reed", "R1", D(100), 1)],
    "shop_order": [(i, who, datetime(2026, 5, i), "Paid", "street", D(total))
                   for i, who, total in ((1, 11, 500), (2, 11, 100), (3, 12, 450), (4, 13, 7))],
    "shop_order_item": [(1, 1, 101, 2, D(200)), (2, 1, 103, 2, D(45)), (3, 2, 105, 1, D(100)), (4, 3, 104, 3, D(150))],
}

TICKETING = {
    "ticket_venue": [(1, "Barn", "East", 300), (2, "Dome", "West", 500)],
    "ticket_event": [(1, 1, "Jam", date(2026, 7, 1), "19:00:00", "Concert"), (2, 2, "Play", date(2026, 7, 1), "20:00:00", "Theatre"),
                     (3, 2, "Solo", date(2026, 7, 9), "18:00:00", "Concert")],
    "ticket_account": [(i, f"u{i}", f"F{i}", f"L{i}", f"u{i}@tickets.example", None, "h", date(2026, 1, 1)) for i in (1, 2, 3)],
    "ticket_tier": [(1, 1, "Floor", D(20), 50), (2, 1, "Stand", D(30), 10), (3, 2, "Stalls", D(45), 80), (4, 3, "Any", D(10), 5)],
    "ticket_purchase": [(i, who, tier, datetime(2026, 6, i), n, D(total)) for i, who, tier, n, total in (
        (1, 1, 1, 3, 60), (2, 1, 3, 1, 45), (3, 2, 2, 2, 60), (4, 2, 4, 5, 50), (5, 3, 1, 1, 20))],
}


def write_tables(spark, folder: str, tables: dict[str, list]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SPECS[name].struct).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def write_empty_tables(spark, folder: str) -> str:
    return write_tables(spark, folder, {name: [] for name in SPECS})
