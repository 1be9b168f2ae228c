"""Shop report jobs over a folder of shop tables.

Each job takes a session and the folder holding the tables and returns the
report as a lazy DataFrame.  ``shop_reports_run`` runs all twelve and writes
each result as its own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.parallel import run_all
from tessera.reports import shop
from tessera.session import new_run_dir
from tessera.sources import Tables, write_table


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of customer rows."""
    return shop.customer_count(Tables(spark, data_dir)["shop_customer"])


def product_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, lowest and highest product price."""
    return shop.product_price_stats(Tables(spark, data_dir)["shop_product"])


def inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value of stock on hand: price times stock over all products."""
    return shop.inventory_value(Tables(spark, data_dir)["shop_product"])


def products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per category, empty categories with 0."""
    db = Tables(spark, data_dir)
    return shop.products_per_category(db["shop_category"], db["shop_product"])


def multi_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories with more than one product."""
    db = Tables(spark, data_dir)
    return shop.multi_product_categories(db["shop_category"], db["shop_product"], more_than=1)


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of known customers with the customer's name and the stored total."""
    db = Tables(spark, data_dir)
    return shop.orders_with_customers(db["shop_order"], db["shop_customer"])


def category_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product count and mean price per category, empty ones included."""
    db = Tables(spark, data_dir)
    return shop.category_price_summary(db["shop_category"], db["shop_product"])


def category_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its category, plus a row per empty category."""
    db = Tables(spark, data_dir)
    return shop.category_catalog(db["shop_product"], db["shop_category"])


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spent per customer over the lines of all their orders."""
    db = Tables(spark, data_dir)
    return shop.customer_spend(db["shop_customer"], db["shop_order"], db["shop_order_item"])


def products_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products priced strictly above the mean price."""
    return shop.products_above_average(Tables(spark, data_dir)["shop_product"])


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer, customers without orders with 0."""
    db = Tables(spark, data_dir)
    return shop.orders_per_customer(db["shop_customer"], db["shop_order"])


def above_average_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose spend is strictly above the mean spend."""
    db = Tables(spark, data_dir)
    return shop.above_average_spenders(db["shop_customer"], db["shop_order"],
                                       db["shop_order_item"])


def orders_with_customers_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order list with the total recomputed from the order lines."""
    db = Tables(spark, data_dir)
    return shop.orders_with_customers_v2(db["shop_order"], db["shop_customer"],
                                         db["shop_order_item"])


# The twelve shop reports in their customary order.
SHOP_REPORTS = {
    "customer_count": customer_count,
    "product_price_stats": product_price_stats,
    "inventory_value": inventory_value,
    "products_per_category": products_per_category,
    "multi_product_categories": multi_product_categories,
    "orders_with_customers": orders_with_customers,
    "category_price_summary": category_price_summary,
    "category_catalog": category_catalog,
    "customer_spend": customer_spend,
    "products_above_average": products_above_average,
    "orders_per_customer": orders_per_customer,
    "above_average_spenders": above_average_spenders,
}


def write_reports(spark: SparkSession, data_dir: str, reports: dict, out_dir: str) -> DataFrame:
    """Write each report as its own table, in its stated order; count what was written.

    The reports are independent, so they run as concurrent Spark jobs.

    A sorted DataFrame is written range-partitioned, so part files and the
    rows inside them follow the report's order.  Counts come from the stored
    files, whose Parquet footers hold row counts.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}.parquet" for name in reports}
    run_all({name: (lambda name=name, job=job: write_table(job(spark, data_dir), paths[name]))
             for name, job in reports.items()})
    counts = [spark.read.parquet(paths[name])
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("report_name"), "row_count") for name in reports]
    result = counts[0]
    for df in counts[1:]:
        result = result.unionByName(df)
    return result


def shop_reports_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the twelve shop reports, write each, and list their row counts."""
    out_dir = out_dir or new_run_dir(spark, "shop-reports")
    return write_reports(spark, data_dir, SHOP_REPORTS, out_dir)
