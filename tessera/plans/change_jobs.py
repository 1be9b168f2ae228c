"""Table-change jobs: updates, defaults, ids, de-duplication and deletes.

Jobs that produce a whole table return it; jobs whose result is a set of
tables write them to a fresh folder under the shared folder and return a
summary.  Inputs are never overwritten.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.operators.dedup import drop_exact_copies
from tessera.operators.ids import assign_ids
from tessera.parallel import run_all
from tessera.reports.shop import order_totals
from tessera.reports.ticketing import venue_name_of
from tessera.schema import SHOP_ORDER, SHOP_TABLES
from tessera.session import new_run_dir
from tessera.sources import Tables, write_table

# Clock value bound once for the default-filling jobs.
DEFAULT_NOW = datetime(2027, 1, 1, 0, 0, 0)


def venue_capacity_update(spark: SparkSession, data_dir: str, venue_id: int = 1,
                          new_capacity: int = 12000) -> DataFrame:
    """Set a new capacity on every venue named like venue ``venue_id``."""
    venue = Tables(spark, data_dir)["ticket_venue"]
    name = venue_name_of(venue, venue_id)
    return changes.update_where(venue, F.col("name") == name, {"capacity": new_capacity})


VENUE_CAPACITY_UPDATE_SQL = """
SELECT venue_id, name, location,
       CASE WHEN name = (SELECT name FROM ticket_venue WHERE venue_id = 1)
            THEN 12000 ELSE capacity END AS capacity
FROM ticket_venue
"""


def event_time_update(spark: SparkSession, data_dir: str, event_id: int = 1,
                      new_time: str = "20:00:00") -> DataFrame:
    """Change the start time of one event."""
    event = Tables(spark, data_dir)["ticket_event"]
    return changes.update_where(event, F.col("event_id") == event_id, {"event_time": new_time})


EVENT_TIME_UPDATE_SQL = """
SELECT event_id, venue_id, name, event_date,
       CASE WHEN event_id = 1 THEN '20:00:00' ELSE event_time END AS event_time, event_type
FROM ticket_event
"""


def delete_venues_named(venue: DataFrame, event: DataFrame, venue_name):
    """Delete venues with exactly this name unless an event refers to one of them.

    Returns (resulting venue table, blocking events).  The refusal is decided
    in the plan itself: doomed rows are kept when any blocker exists.
    """
    is_doomed = F.coalesce(F.col("name") == venue_name, F.lit(False))
    doomed = venue.where(is_doomed).select("venue_id")
    blocking = event.join(doomed, "venue_id", "left_semi")
    refused = blocking.select(F.lit(True)).limit(1).exists()
    return venue.where(~is_doomed | refused), blocking


def delete_venue_by_name(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Delete venues named like the venue with the largest id, unless events use them.

    Writes the resulting venue table, the blocking events and a one-row
    outcome (the name, how many venues it matched, how many events block the
    delete, and whether it was refused); returns the resulting table as stored.
    """
    db = Tables(spark, data_dir)
    venue = db["ticket_venue"]
    name = venue.agg(F.max_by("name", "venue_id")).scalar()
    result, blocking = delete_venues_named(venue, db["ticket_event"], name)
    out_dir = out_dir or new_run_dir(spark, "delete-venue")
    write_table(blocking, f"{out_dir}/blocking_events.parquet")
    stored_blocking = spark.read.parquet(f"{out_dir}/blocking_events.parquet")
    blockers = stored_blocking.agg(F.count(F.lit(1))).scalar()
    outcome = venue.agg(
        F.max_by("name", "venue_id").alias("venue_name"),
        F.count(F.when(F.coalesce(F.col("name") == name, F.lit(False)), 1))
        .alias("doomed_venues")
    ).select("venue_name", "doomed_venues", blockers.alias("blocking_events"),
             (blockers > 0).alias("refused"))
    write_table(outcome, f"{out_dir}/outcome.parquet")
    write_table(result, f"{out_dir}/ticket_venue.parquet")
    return spark.read.schema(result.schema).parquet(f"{out_dir}/ticket_venue.parquet")


DELETE_VENUE_BY_NAME_SQL = """
WITH doomed AS (
    SELECT venue_id FROM ticket_venue
    WHERE name = (SELECT name FROM ticket_venue ORDER BY venue_id DESC LIMIT 1)
), blocked AS (
    SELECT EXISTS (SELECT 1 FROM ticket_event WHERE venue_id IN (SELECT venue_id FROM doomed))
        AS b
)
SELECT v.* FROM ticket_venue v
WHERE (SELECT b FROM blocked) OR v.venue_id NOT IN (SELECT venue_id FROM doomed)
"""


def delete_blockers(spark: SparkSession, data_dir: str, category_id: int = 1) -> DataFrame:
    """Rows that forbid deleting the products of one category."""
    db = Tables(spark, data_dir).as_dict([s.name for s in SHOP_TABLES])
    doomed = db["shop_product"].where(F.col("category_id") == category_id).select("product_id")
    found = changes.delete_blockers(db, SHOP_TABLES, "shop_product", doomed)
    return found.select("table_name", "row_id", F.col("parent_id").alias("product_id"))


DELETE_BLOCKERS_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'shop_order_item' AS table_name, order_item_id AS row_id, product_id
    FROM shop_order_item
    WHERE product_id IN (SELECT product_id FROM shop_product WHERE category_id = 1)
    UNION ALL
    SELECT 'shop_rent', rent_id, product_id FROM shop_rent
    WHERE product_id IN (SELECT product_id FROM shop_product WHERE category_id = 1)
    UNION ALL
    SELECT 'shop_buy_in', buy_in_id, product_id FROM shop_buy_in
    WHERE product_id IN (SELECT product_id FROM shop_product WHERE category_id = 1)
) b
"""

CASCADE_TABLES = ("shop_customer", "shop_order", "shop_order_item", "shop_rent", "shop_buy_in")


def customer_delete_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            email_suffix: str = "@letters.invalid") -> DataFrame:
    """Delete customers whose email ends with ``email_suffix``, with their orders,
    order lines, rentals and buy-ins; write the five resulting tables.

    Returns one row per table: rows deleted and rows remaining, as stored.
    """
    tables = Tables(spark, data_dir)
    db = tables.as_dict([s.name for s in SHOP_TABLES])
    outcome = changes.delete_cascade(db, SHOP_TABLES, "shop_customer",
                                     F.col("email").endswith(email_suffix))
    if outcome.blockers.limit(1).count() > 0:
        raise changes.DeleteRefused("restricted rows reference the deleted rows")
    out_dir = out_dir or new_run_dir(spark, "customer-delete")

    def write_one(name):
        path = write_table(outcome.remaining[name], f"{out_dir}/{name}.parquet")
        after = spark.read.parquet(path).count()
        return (name, db[name].count() - after, after)

    counts = run_all({name: (lambda name=name: write_one(name)) for name in CASCADE_TABLES})
    return spark.createDataFrame(
        [counts[name] for name in CASCADE_TABLES],
        "table_name string, rows_deleted bigint, rows_remaining bigint")


CUSTOMER_DELETE_CASCADE_SQL = """
WITH dc AS (SELECT customer_id FROM shop_customer WHERE suffix(email, '@letters.invalid')),
     dord AS (SELECT order_id FROM shop_order WHERE customer_id IN (SELECT customer_id FROM dc))
SELECT 'shop_customer' AS table_name,
       COUNT(*) FILTER (WHERE suffix(email, '@letters.invalid')) AS rows_deleted,
       COUNT(*) FILTER (WHERE NOT coalesce(suffix(email, '@letters.invalid'), false))
           AS rows_remaining
FROM shop_customer
UNION ALL
SELECT 'shop_order', COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM dc)),
       COUNT(*) FILTER (WHERE customer_id IS NULL
                        OR customer_id NOT IN (SELECT customer_id FROM dc))
FROM shop_order
UNION ALL
SELECT 'shop_order_item', COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM dord)),
       COUNT(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM dord))
FROM shop_order_item
UNION ALL
SELECT 'shop_rent', COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM dc)),
       COUNT(*) FILTER (WHERE customer_id IS NULL
                        OR customer_id NOT IN (SELECT customer_id FROM dc))
FROM shop_rent
UNION ALL
SELECT 'shop_buy_in', COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM dc)),
       COUNT(*) FILTER (WHERE customer_id IS NULL
                        OR customer_id NOT IN (SELECT customer_id FROM dc))
FROM shop_buy_in
"""


def order_defaults(spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Fill omitted order dates and statuses with their declared defaults."""
    return changes.fill_defaults(Tables(spark, data_dir)["shop_order"], SHOP_ORDER, now)


ORDER_DEFAULTS_SQL = """
SELECT order_id, customer_id, COALESCE(order_date, TIMESTAMP '2027-01-01 00:00:00') AS order_date,
       COALESCE(status, 'New') AS status, shipping_address, total_amount
FROM shop_order
"""


def purchase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases with rows delivered more than once kept once.

    Whole rows are compared, so the table is shuffled once.
    """
    return drop_exact_copies(Tables(spark, data_dir)["ticket_purchase"])


PURCHASE_DEDUP_SQL = "SELECT DISTINCT * FROM ticket_purchase"


def purchase_order():
    """Purchase date (nulls last), then id, then the remaining columns."""
    return [F.asc_nulls_last(c) for c in ("purchase_date", "purchase_id", "customer_id",
                                          "ticket_type_id", "quantity", "total_price")]


def assign_purchase_ids(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Consecutive surrogate keys for distinct purchases, by date then id."""
    purchases = Tables(spark, data_dir)["ticket_purchase"]
    return (assign_ids(purchases, purchase_order(), start=start, drop_copies=True)
            .select("purchase_id", "new_id"))


ASSIGN_PURCHASE_IDS_SQL = """
SELECT purchase_id,
       ROW_NUMBER() OVER (ORDER BY purchase_date NULLS LAST, purchase_id NULLS LAST,
                          customer_id NULLS LAST, ticket_type_id NULLS LAST,
                          quantity NULLS LAST, total_price NULLS LAST) AS new_id
FROM (SELECT DISTINCT * FROM ticket_purchase) d
"""


def refresh_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order totals replaced by totals recomputed from the lines, where there are any."""
    db = Tables(spark, data_dir)
    order = db["shop_order"].withColumn("total_amount", F.col("total_amount").cast("decimal(38,2)"))
    totals = order_totals(db["shop_order_item"])
    return changes.update_from(order, totals, ["order_id"], {"total_amount": "total_amount"},
                               only_non_null=True, key_is_unique=True)


REFRESH_ORDER_TOTALS_SQL = """
WITH t AS (
    SELECT order_id, SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS total
    FROM shop_order_item GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.order_date, o.status, o.shipping_address,
       CAST(COALESCE(t.total, o.total_amount) AS DECIMAL(38,2)) AS total_amount
FROM shop_order o LEFT JOIN t ON t.order_id = o.order_id
"""
