"""Jobs over the shop's customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import merged_keys, point_to_kept
from tessera.schema import SERVICE_TABLES, SHOP_CUSTOMER, SHOP_TABLES, children_of
from tessera.session import new_run_dir
from tessera.sources import Tables
from tessera.sources.releases import publish


def customer_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge customers registered more than once under one email and re-point their rows.

    Emails are compared without spaces around them and without case; an empty one matches nothing.
    The customer with the smallest id stays as it is.  The customers and all tables that
    refer to them are published in ``out_dir`` as one release, with the merged ids
    (``merged_customer``).  Returns each dropped customer, the one kept, and how many rows referred to it.
    """
    references = {child.name: ref.column for child, ref in children_of("shop_customer", SHOP_TABLES + SERVICE_TABLES)}
    db = Tables(spark, data_dir)
    customer, key = db["shop_customer"], SHOP_CUSTOMER.key
    merged = merged_keys(customer, key, F.nullif(F.lower(F.trim("email")), F.lit("")))
    # Rows per customer, counted before any of them is shuffled.
    counts = [db[name].groupBy(F.col(column).alias(key)).count() for name, column in references.items()]
    moved = counts[0]
    for part in counts[1:]:
        moved = moved.unionByName(part)
    report = (merged.join(moved, key, "left").groupBy(*merged.columns)
              .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("references_moved")))
    tables = {name: point_to_kept(db[name], column, merged) for name, column in references.items()}
    tables |= {"shop_customer": customer.join(merged, key, "left_anti"), "merged_customer": report}
    release = publish(spark, tables, out_dir or new_run_dir(spark, "customer-merge"))
    return spark.read.schema(report.schema).parquet(f"{release}/merged_customer.parquet")


CUSTOMER_MERGE_SQL = f"""
WITH keyed AS (SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email FROM shop_customer),
     kept AS (SELECT customer_id, CASE WHEN email IS NULL THEN customer_id ELSE MIN(customer_id) OVER (PARTITION BY email) END AS kept_customer_id
              FROM keyed),
     moved AS ({' UNION ALL '.join(f'SELECT customer_id FROM {child.name}' for child, _ in children_of('shop_customer', SHOP_TABLES + SERVICE_TABLES))})
SELECT k.customer_id, k.kept_customer_id, COUNT(m.customer_id) AS references_moved
FROM (SELECT DISTINCT * FROM kept) k LEFT JOIN moved m ON m.customer_id = k.customer_id
WHERE k.customer_id <> k.kept_customer_id GROUP BY 1, 2
"""
