"""Jobs over the shop's services: studio bookings, repairs and setups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.bookings import double_bookings
from tessera.operators.load import load_tables
from tessera.plans.load_jobs import load_counts, load_sql
from tessera.reports import services
from tessera.schema import SERVICE_TABLES, SHOP_CATEGORY, SHOP_CUSTOMER, SHOP_PRODUCT
from tessera.session import new_run_dir
from tessera.sources import Tables, read_table

#: Tables that bookings, repairs and setups refer to.
PARENTS = (SHOP_CUSTOMER, SHOP_CATEGORY, SHOP_PRODUCT)


def service_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load studio bookings, repairs and setups of loaded customers and products.

    The parents are loaded first, into the same folder; rejected rows go to quarantine.
    """
    counts = load_tables(spark, data_dir, PARENTS + SERVICE_TABLES, out_dir or new_run_dir(spark, "service-load"))
    return load_counts(spark, counts[len(PARENTS):])


def monthly_revenue_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of sales, rentals, studio sessions, repairs and setups."""
    names = ("shop_order", "shop_order_item", "shop_product", "shop_rent", *(s.name for s in SERVICE_TABLES))
    return services.monthly_revenue(Tables(spark, data_dir).as_dict(names))


def studio_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studio bookings that must be moved because the only room was already taken.

    Cancelled bookings and those without a date or a duration take no time.
    """
    booking = read_table(spark, data_dir, "shop_studio_booking", strict=True)
    taken = booking.where("NOT (status <=> 'Cancelled') AND record_date IS NOT NULL AND duration >= 1")
    refused = double_bookings(taken.select(F.col("studio_id").alias("id"), F.col("record_date").alias("start"),
                                           (F.col("record_date") + F.make_dt_interval(hours=F.col("duration"))).alias("end")))
    return refused.withColumnRenamed("id", "studio_id").join(taken, "studio_id").select("studio_id", "customer_id", "blocked_by")


SERVICE_LOAD_SQL = (f"SELECT * FROM ({load_sql(PARENTS + SERVICE_TABLES, {})}) "
                    f"WHERE table_name IN ({', '.join(repr(s.name) for s in SERVICE_TABLES)})")
