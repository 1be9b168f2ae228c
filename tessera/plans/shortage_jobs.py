"""Jobs that find where more was sold or rented out than there was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.reports import shortages
from tessera.sources import Tables


def oversold_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that took tickets beyond their tier's allocation."""
    db = Tables(spark, data_dir)
    return shortages.oversold_purchases(db["ticket_tier"], db["ticket_purchase"])


def rentals_beyond_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which more items of a product were rented out than the shop has."""
    db = Tables(spark, data_dir)
    return shortages.rentals_beyond_stock(db["shop_rent"], db["shop_product"])
