"""Derived-value jobs and the SQL views over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.reports import derived
from tessera.sources import Tables


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals recomputed from the order lines."""
    return derived.order_totals(Tables(spark, data_dir)["shop_order_item"])


def rent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental charges from today's price, percentage and duration."""
    db = Tables(spark, data_dir)
    return derived.rent_totals(db["shop_rent"], db["shop_product"])


def buy_in_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-in profit and sold flag recomputed from prices and status."""
    return derived.buy_in_profit(Tables(spark, data_dir)["shop_buy_in"])


def sold_buy_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-ins whose status is Sold."""
    return derived.sold_buy_ins(Tables(spark, data_dir)["shop_buy_in"])


VIEW_NAMES = ("order_totals", "rent_totals", "buy_in_profit")


def register_views(db: dict[str, DataFrame]) -> None:
    """Create or replace the three derived-value views for use from SQL."""
    views = {
        "order_totals": derived.order_totals(db["shop_order_item"]),
        "rent_totals": derived.rent_totals(db["shop_rent"], db["shop_product"]),
        "buy_in_profit": derived.buy_in_profit(db["shop_buy_in"]),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def shop_views_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and report how many rows each returns."""
    register_views(Tables(spark, data_dir))
    frames = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name in VIEW_NAMES]
    result = frames[0]
    for df in frames[1:]:
        result = result.unionByName(df)
    return result


SHOP_VIEWS_REGISTER_SQL = f"""
SELECT 'order_totals' AS view_name, COUNT(*) AS row_count FROM ({derived.ORDER_TOTALS_SQL}) a
UNION ALL
SELECT 'rent_totals', COUNT(*) FROM ({derived.RENT_TOTALS_SQL}) b
UNION ALL
SELECT 'buy_in_profit', COUNT(*) FROM ({derived.BUY_IN_PROFIT_SQL}) c
"""
