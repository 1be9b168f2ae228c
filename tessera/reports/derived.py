"""Derived values the normalized shop schema recomputes instead of storing.

``order_totals``, ``rent_totals`` and ``buy_in_profit`` are the values behind
the shop's three views; ``sold_buy_ins`` is the buy-in status filter.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.money import SUM_MONEY

ORDER_TOTALS_SQL = """
SELECT order_id,
       CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,2))
           AS total_amount
FROM shop_order_item
WHERE order_id IS NOT NULL
GROUP BY order_id
"""


def rent_price(price, percentage, duration):
    """price x percentage / 100 x duration, exact, rounded once to cents (halves away from 0)."""
    exact = price * percentage * duration.cast("decimal(10,0)") * F.lit(Decimal("0.01"))
    return F.round(exact, 2).cast(SUM_MONEY)


def rent_totals(rent: DataFrame, product: DataFrame) -> DataFrame:
    """Rental charge per rental of a known product, from today's product price."""
    return (rent.select("rent_id", "product_id", "percentage_from_price", "duration")
            .join(product.select("product_id", "price"), "product_id")
            .select("rent_id",
                    rent_price(F.col("price"), F.col("percentage_from_price"), F.col("duration"))
                    .alias("total_rent_price")))


RENT_TOTALS_SQL = """
SELECT r.rent_id,
       CAST(ROUND(p.price * r.percentage_from_price * CAST(r.duration AS DECIMAL(10,0))
                  * CAST(0.01 AS DECIMAL(2,2)), 2) AS DECIMAL(38,2)) AS total_rent_price
FROM shop_rent r JOIN shop_product p ON p.product_id = r.product_id
"""


def buy_in_values(buy_in: DataFrame):
    """Recomputed profit and sold flag; the stored columns play no part."""
    profit = (F.col("selling_price") - F.col("buy_in_price")).cast("decimal(11,2)")
    sold = F.col("status") == F.lit("Sold")
    return profit, sold


def buy_in_profit(buy_in: DataFrame) -> DataFrame:
    profit, sold = buy_in_values(buy_in)
    return buy_in.select("buy_in_id", profit.alias("total_profit"), sold.alias("is_sold"))


BUY_IN_PROFIT_SQL = """
SELECT buy_in_id, CAST(selling_price - buy_in_price AS DECIMAL(11,2)) AS total_profit,
       status = 'Sold' AS is_sold
FROM shop_buy_in
"""


def sold_buy_ins(buy_in: DataFrame) -> DataFrame:
    """Buy-in rows whose status is exactly 'Sold', all columns unchanged."""
    return buy_in.where(F.col("status") == F.lit("Sold"))


SOLD_BUY_INS_SQL = "SELECT * FROM shop_buy_in WHERE status = 'Sold'"

__all__ = ["BUY_IN_PROFIT_SQL", "ORDER_TOTALS_SQL", "RENT_TOTALS_SQL", "SOLD_BUY_INS_SQL",
           "buy_in_profit", "buy_in_values", "rent_price", "rent_totals",
           "sold_buy_ins"]
