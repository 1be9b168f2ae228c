"""Reports over the shop's services: studio sessions, repairs and setups beside its trade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.money import SUM_MONEY, line_amount
from tessera.operators.dedup import drop_exact_copies
from tessera.reports.derived import rent_price


def _monthly(entries: DataFrame, service: str, day: str, amount: Column, number: Column | None = None) -> DataFrame:
    """Number and sum per month of entries that have both a date and an amount."""
    dated = entries.select(F.trunc(F.col(day).cast("date"), "month").alias("month"), amount.alias("amount"),
                           (F.lit(1) if number is None else number).alias("number")).dropna()
    return dated.groupBy("month").agg(F.sum("number").alias("entries"), F.sum("amount").cast(SUM_MONEY).alias("revenue")).select(
        "month", F.lit(service).alias("service"), "entries", "revenue")


def monthly_revenue(db: dict[str, DataFrame]) -> DataFrame:
    """Entries and revenue per calendar month and line of business.

    Sales count at the order's date, rentals at today's charge on the day of pick-up, studio sessions on their
    day, repairs and setups once finished.  Entries of any status count, exact copies of a row once; entries
    without a date or an amount, or of an unknown order or product, are left out.
    """
    db = {name: drop_exact_copies(df) for name, df in db.items()}
    # Lines are summed per order first, so one row per order meets the orders.
    per_order = (db["shop_order_item"].select("order_id", line_amount("quantity", "unit_price").alias("amount")).dropna()
                 .groupBy("order_id").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("lines")))
    charge = rent_price(F.col("price"), F.col("percentage_from_price"), F.col("duration"))
    months = [
        _monthly(db["shop_order"].select("order_id", "order_date").join(per_order, "order_id"), "sale", "order_date", F.col("amount"), F.col("lines")),
        _monthly(db["shop_rent"].join(db["shop_product"].select("product_id", "price"), "product_id"), "rental", "pick_up_date", charge),
        _monthly(db["shop_studio_booking"], "studio", "record_date", F.col("price")),
        _monthly(db["shop_repair"], "repair", "completion_date", F.col("final_price")),
        _monthly(db["shop_setup"], "setup", "completed_date", F.col("price")),
    ]
    result = months[0]
    for part in months[1:]:
        result = result.unionByName(part)
    return result


MONTHLY_REVENUE_SQL = """
WITH entry AS (
    SELECT 'sale' AS service, o.order_date AS day, CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price AS amount
    FROM (SELECT DISTINCT * FROM shop_order_item) i JOIN (SELECT DISTINCT * FROM shop_order) o USING (order_id)
    UNION ALL
    SELECT 'rental', r.pick_up_date,
           ROUND(p.price * r.percentage_from_price * CAST(r.duration AS DECIMAL(10,0)) * CAST(0.01 AS DECIMAL(2,2)), 2)
    FROM (SELECT DISTINCT * FROM shop_rent) r JOIN (SELECT DISTINCT * FROM shop_product) p USING (product_id)
    UNION ALL SELECT 'studio', record_date, price FROM (SELECT DISTINCT * FROM shop_studio_booking)
    UNION ALL SELECT 'repair', completion_date, final_price FROM (SELECT DISTINCT * FROM shop_repair)
    UNION ALL SELECT 'setup', completed_date, price FROM (SELECT DISTINCT * FROM shop_setup))
SELECT CAST(date_trunc('month', day) AS DATE) AS month, service, COUNT(*) AS entries, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM entry WHERE day IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
"""
