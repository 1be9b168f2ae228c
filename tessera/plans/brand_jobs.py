"""Brand keys for products whose brands are spelled in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.normalize import swap_in_key
from tessera.operators.spellings import unify_spellings
from tessera.session import new_run_dir
from tessera.sources import Tables, write_and_reload
from tessera.sources.releases import publish


def unify_brands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recognize different spellings of one brand, so that each brand gets a single key.

    Publishes in ``out_dir`` the brand table (``brand``) and the products with brand_id in place
    of the brand text; products without a brand have no key.
    """
    product = Tables(spark, data_dir)["shop_product"]
    out_dir = out_dir or new_run_dir(spark, "unify-brands")
    spellings = write_and_reload(spark, unify_spellings(product, "brand").select(
        "name", F.col("row_count").alias("product_count"), F.col("kept_name").alias("brand_name"), F.col("name_id").alias("brand_id")),
        f"{out_dir}/spellings.parquet")
    publish(spark, {"brand": spellings.select("brand_id", F.col("brand_name").alias("name")).distinct(),
                    "shop_product": swap_in_key(product, spellings.select("brand_id", "name"), "brand", "brand_id")}, out_dir)
    return spellings


UNIFY_BRANDS_SQL = r"""
WITH texts AS (SELECT brand AS name, COUNT(*) AS product_count,
                      lower(trim(regexp_replace(nfc_normalize(brand), ' +', ' ', 'g'), ' ')) AS folded
               FROM shop_product WHERE brand IS NOT NULL GROUP BY brand),
     kept AS (SELECT folded, first(name ORDER BY product_count DESC, name) AS brand_name FROM texts WHERE folded <> '' GROUP BY folded)
SELECT name, product_count, brand_name, DENSE_RANK() OVER (ORDER BY brand_name) AS brand_id FROM texts JOIN kept USING (folded)
"""
