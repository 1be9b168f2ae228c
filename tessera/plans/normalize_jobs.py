"""Jobs of the shop's migration to its normalized schema.

In the first schema the product carries its brand as text, and orders,
rentals and buy-ins store totals, profits and flags that can be recomputed.
The normalized schema keeps brands in their own table, references them by
key and drops the stored derived values.  Before they are dropped, the
reconciliation jobs report where the stored values disagree with the
recomputed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import integrity, normalize
from tessera.operators.dependencies import minimal_dependencies
from tessera.operators.normalize import Dependency
from tessera.parallel import run_all
from tessera.plans.integrity_jobs import validation_sql
from tessera.reports import derived
from tessera.reports.shop import order_totals
from tessera.schema import DERIVED_COLUMNS, NORMALIZED_SPECS, NORMALIZED_TABLES, SHOP_TABLES
from tessera.session import new_run_dir
from tessera.sources import Tables, write_table

# ---------------------------------------------------------------- brand lookup


def brands(product: DataFrame) -> DataFrame:
    return normalize.extract_dimension(product, "brand", "brand_id")


def products_with_brand_key(product: DataFrame, brand: DataFrame) -> DataFrame:
    return normalize.swap_in_key(product, brand, "brand", "brand_id")


def extract_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand lookup table: distinct exact brand texts numbered in code-point order."""
    return brands(Tables(spark, data_dir)["shop_product"])


EXTRACT_BRAND_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY name) AS brand_id, name
FROM (SELECT DISTINCT brand AS name FROM shop_product WHERE brand IS NOT NULL) b
"""


def product_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the brand key in place of the brand text."""
    product = Tables(spark, data_dir)["shop_product"]
    return products_with_brand_key(product, brands(product))


PRODUCT_V2_SQL = f"""
WITH b AS ({EXTRACT_BRAND_SQL})
SELECT p.product_id, p.category_id, b.brand_id, p.model, p.price, p.stock_quantity
FROM shop_product p LEFT JOIN b ON b.name = p.brand
"""


def add_brand_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table with an empty, nullable brand key appended."""
    return normalize.add_column(Tables(spark, data_dir)["shop_product"], "brand_id", "bigint")


ADD_BRAND_KEY_COLUMN_SQL = "SELECT *, CAST(NULL AS BIGINT) AS brand_id FROM shop_product"


def brand_key_blockers(product_v2_df: DataFrame, brand: DataFrame) -> DataFrame:
    """Products that stop the brand key becoming required and a reference."""
    null_key = (product_v2_df.where(F.col("brand_id").isNull())
                .select("product_id", F.lit("null brand").alias("reason")))
    unknown = (product_v2_df.where(F.col("brand_id").isNotNull())
               .join(brand.select("brand_id"), "brand_id", "left_anti")
               .select("product_id", F.lit("unknown brand").alias("reason")))
    return null_key.unionByName(unknown)


def brand_key_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that stop the brand key becoming required and a reference."""
    product = Tables(spark, data_dir)["shop_product"]
    brand = brands(product)
    return brand_key_blockers(products_with_brand_key(product, brand), brand)


BRAND_KEY_CONSTRAINT_CHECK_SQL = """
SELECT product_id, 'null brand' AS reason FROM shop_product WHERE brand IS NULL
"""

# ---------------------------------------------------------------- derived columns


def without_derived(db: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: normalize.drop_columns(db[name], cols) for name, cols in DERIVED_COLUMNS.items()}


def _shape_of_tables(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """table_name, row_count and column_count of stored tables (counts from the footers)."""
    frames = []
    for name, path in paths.items():
        stored = spark.read.parquet(path)
        frames.append(stored.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count",
                              F.lit(len(stored.columns)).alias("column_count")))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def drop_derived_columns(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write orders, rentals and buy-ins without their stored derived columns."""
    db = Tables(spark, data_dir).as_dict(list(DERIVED_COLUMNS))
    out_dir = out_dir or new_run_dir(spark, "drop-derived")
    paths = run_all({name: (lambda name=name, df=df: write_table(df, f"{out_dir}/{name}.parquet"))
                     for name, df in without_derived(db).items()})
    return _shape_of_tables(spark, paths)


DROP_DERIVED_COLUMNS_SQL = """
SELECT 'shop_order' AS table_name, COUNT(*) AS row_count, 5 AS column_count FROM shop_order
UNION ALL SELECT 'shop_rent', COUNT(*), 9 FROM shop_rent
UNION ALL SELECT 'shop_buy_in', COUNT(*), 7 FROM shop_buy_in
"""

# ---------------------------------------------------------------- dependencies

MODEL_BRAND = Dependency("shop_product", ("model",), ("brand",))

# Functional dependencies the normalized design relies on.
DECLARED_DEPENDENCIES = [
    MODEL_BRAND,
    Dependency("shop_product", ("model",), ("category_id",)),
    Dependency("shop_customer", ("email",), ("first_name", "last_name")),
    Dependency("ticket_account", ("username",), ("email",)),
    Dependency("ticket_event", ("name",), ("venue_id",)),
    Dependency("ticket_tier", ("event_id", "type_name"), ("price",)),
]


def model_brand_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models carried by more than one brand value (null counting as a value)."""
    product = Tables(spark, data_dir)["shop_product"]
    return normalize.dependency_violations(product, MODEL_BRAND.lhs, MODEL_BRAND.rhs,
                                           count_name="brand_count")


MODEL_BRAND_DEPENDENCY_SQL = """
SELECT model, COUNT(*) AS brand_count
FROM (SELECT DISTINCT model, brand FROM shop_product) d
GROUP BY model HAVING COUNT(*) > 1
"""


def normal_form_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which declared functional dependencies the data refutes."""
    tables = Tables(spark, data_dir)
    db = tables.as_dict(sorted({d.table for d in DECLARED_DEPENDENCIES}))
    return normalize.normal_form_audit(db, DECLARED_DEPENDENCIES)


def _audit_sql(dep: Dependency) -> str:
    cols = ", ".join(dep.lhs + dep.rhs)
    lhs = ", ".join(dep.lhs)
    return (f"SELECT '{dep.name}' AS dependency, COUNT(*) = 0 AS holds, "
            f"COUNT(*) AS violating_groups FROM (SELECT {lhs} FROM "
            f"(SELECT DISTINCT {cols} FROM {dep.table}) d GROUP BY {lhs} HAVING COUNT(*) > 1) g")


NORMAL_FORM_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(d) for d in DECLARED_DEPENDENCIES)

# ---------------------------------------------------------------- reconciliation


def order_total_mismatches(order: DataFrame, item: DataFrame) -> DataFrame:
    recomputed = order_totals(item).withColumnRenamed("total_amount", "recomputed_total")
    return (order.select("order_id", F.col("total_amount").alias("stored_total"))
            .join(recomputed, "order_id", "left")
            .where(normalize.differs(F.col("stored_total"), F.col("recomputed_total"))))


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total differs from the total of their lines."""
    db = Tables(spark, data_dir)
    return order_total_mismatches(db["shop_order"], db["shop_order_item"])


RECONCILE_ORDER_TOTALS_SQL = f"""
WITH t AS ({derived.ORDER_TOTALS_SQL})
SELECT o.order_id, o.total_amount AS stored_total, t.total_amount AS recomputed_total
FROM shop_order o LEFT JOIN t ON t.order_id = o.order_id
WHERE o.total_amount IS DISTINCT FROM t.total_amount
"""


def rent_total_mismatches(rent: DataFrame, product: DataFrame) -> DataFrame:
    recomputed = derived.rent_price(F.col("price"), F.col("percentage_from_price"), F.col("duration"))
    return (rent.join(product.select("product_id", "price"), "product_id", "left")
            .select("rent_id", F.col("total_rent_price").alias("stored_total"), recomputed.alias("recomputed_total"))
            .where(normalize.differs(F.col("stored_total"), F.col("recomputed_total"))))


def reconcile_rent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals whose stored price differs from the one recomputed from today's price."""
    db = Tables(spark, data_dir)
    return rent_total_mismatches(db["shop_rent"], db["shop_product"])


RECONCILE_RENT_TOTALS_SQL = f"""
WITH t AS ({derived.RENT_TOTALS_SQL})
SELECT r.rent_id, r.total_rent_price AS stored_total, t.total_rent_price AS recomputed_total
FROM shop_rent r LEFT JOIN t ON t.rent_id = r.rent_id
WHERE r.total_rent_price IS DISTINCT FROM t.total_rent_price
"""


def buy_in_mismatches(buy_in: DataFrame) -> DataFrame:
    profit, sold = derived.buy_in_values(buy_in)
    values = buy_in.select(
        "buy_in_id",
        F.col("total_profit").alias("stored_profit"), profit.alias("recomputed_profit"),
        F.col("is_sold").alias("stored_is_sold"), sold.alias("recomputed_is_sold"))
    flagged = values.select(
        "*",
        normalize.differs(F.col("stored_profit"), F.col("recomputed_profit"))
        .alias("profit_differs"),
        normalize.differs(F.col("stored_is_sold"), F.col("recomputed_is_sold"))
        .alias("sold_differs"))
    return flagged.where(F.col("profit_differs") | F.col("sold_differs"))


def reconcile_buy_in_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-ins whose stored profit or sold flag differs from the recomputed values."""
    return buy_in_mismatches(Tables(spark, data_dir)["shop_buy_in"])


RECONCILE_BUY_IN_PROFIT_SQL = """
WITH v AS (
    SELECT buy_in_id, total_profit AS stored_profit,
           CAST(selling_price - buy_in_price AS DECIMAL(11,2)) AS recomputed_profit,
           is_sold AS stored_is_sold, status = 'Sold' AS recomputed_is_sold
    FROM shop_buy_in
)
SELECT *, stored_profit IS DISTINCT FROM recomputed_profit AS profit_differs,
       stored_is_sold IS DISTINCT FROM recomputed_is_sold AS sold_differs
FROM v
WHERE stored_profit IS DISTINCT FROM recomputed_profit
   OR stored_is_sold IS DISTINCT FROM recomputed_is_sold
"""


def category_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category names that the normalized schema's unique-name rule would reject."""
    category = Tables(spark, data_dir)["shop_category"]
    return (normalize.name_collisions(category, "category_id", "name")
            .select("name", F.col("count").alias("category_count"),
                    F.col("min_key").alias("min_category_id"),
                    F.col("max_key").alias("max_category_id")))


CATEGORY_NAME_COLLISIONS_SQL = """
SELECT name, COUNT(*) AS category_count, MIN(category_id) AS min_category_id,
       MAX(category_id) AS max_category_id
FROM shop_category WHERE name IS NOT NULL
GROUP BY name HAVING COUNT(*) > 1
"""

# ---------------------------------------------------------------- whole migration


def normalized_tables(db: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The eight tables of the normalized schema, derived from the first schema's seven."""
    brand = brands(db["shop_product"])
    tables = {
        "brand": brand,
        "shop_customer": db["shop_customer"],
        "shop_category": db["shop_category"],
        "shop_product": products_with_brand_key(db["shop_product"], brand),
        "shop_order_item": db["shop_order_item"],
    }
    tables.update(without_derived(db))
    return {spec.name: tables[spec.name] for spec in NORMALIZED_TABLES}


def normalized_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts per table and check of the shop tables in normalized shape.

    Derives the normalized tables (brand table, brand keys, derived columns
    dropped) without writing them and validates them against the normalized
    rules: unique category and brand names, the brand reference, and every
    rule carried over.  An empty result means the migration would validate.
    """
    db = Tables(spark, data_dir).as_dict([s.name for s in SHOP_TABLES])
    return integrity.validation_summary(normalized_tables(db), NORMALIZED_TABLES,
                                        NORMALIZED_SPECS)


NORMALIZED_VALIDATION_SQL = f"""
WITH brand AS ({EXTRACT_BRAND_SQL}),
shop_product AS (
    SELECT p.product_id, p.category_id, b.brand_id, p.model, p.price, p.stock_quantity
    FROM shop_product p LEFT JOIN brand b ON b.name = p.brand),
shop_order AS (
    SELECT order_id, customer_id, order_date, status, shipping_address FROM shop_order),
shop_rent AS (
    SELECT rent_id, customer_id, product_id, pick_up_date, duration, return_date, status,
           percentage_from_price, deposit_amount FROM shop_rent),
shop_buy_in AS (
    SELECT buy_in_id, customer_id, product_id, condition, status, buy_in_price, selling_price
    FROM shop_buy_in)
{validation_sql(NORMALIZED_TABLES, NORMALIZED_SPECS)}
"""


def shop_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Migrate the shop tables to the normalized schema.

    1. Report stored derived values that disagree with recomputed ones
       (``mismatches/``), before they are dropped.
    2. Build the brand table and product brand keys; drop derived columns.
    3. Write the normalized tables (``normalized/``), never over the input.
    4. Validate them against the normalized rules, including unique category
       names and the brand reference, and write the counts (``validation``).

    Returns one row per normalized table with its row and column counts.
    """
    db = Tables(spark, data_dir).as_dict([s.name for s in SHOP_TABLES])
    out_dir = out_dir or new_run_dir(spark, "shop-normalize")
    mismatches = {
        "order_totals": order_total_mismatches(db["shop_order"], db["shop_order_item"]),
        "rent_totals": rent_total_mismatches(db["shop_rent"], db["shop_product"]),
        "buy_in_profit": buy_in_mismatches(db["shop_buy_in"]),
    }

    def write_all(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
        return run_all({name: (lambda name=name, df=df: write_table(df, f"{out_dir}/{folder}/{name}.parquet"))
                        for name, df in tables.items()})

    write_all(mismatches, "mismatches")  # complete before any derived column is dropped
    paths = write_all(normalized_tables(db), "normalized")
    stored = {name: spark.read.parquet(path) for name, path in paths.items()}
    write_table(integrity.validation_summary(stored, NORMALIZED_TABLES, NORMALIZED_SPECS),
                f"{out_dir}/validation.parquet")
    return _shape_of_tables(spark, paths)


SHOP_NORMALIZE_SQL = """
SELECT 'brand' AS table_name, COUNT(DISTINCT brand) AS row_count, 2 AS column_count
FROM shop_product
UNION ALL SELECT 'shop_customer', COUNT(*), 6 FROM shop_customer
UNION ALL SELECT 'shop_category', COUNT(*), 3 FROM shop_category
UNION ALL SELECT 'shop_product', COUNT(*), 6 FROM shop_product
UNION ALL SELECT 'shop_order', COUNT(*), 5 FROM shop_order
UNION ALL SELECT 'shop_order_item', COUNT(*), 5 FROM shop_order_item
UNION ALL SELECT 'shop_rent', COUNT(*), 9 FROM shop_rent
UNION ALL SELECT 'shop_buy_in', COUNT(*), 7 FROM shop_buy_in
"""

# ---------------------------------------------------------------- candidates for normalization


def find_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All minimal functional dependencies within products, orders, rentals and buy-ins."""
    db = Tables(spark, data_dir).as_dict(("shop_product", "shop_order", "shop_rent", "shop_buy_in"))
    found = run_all({name: (lambda df=df: minimal_dependencies(df)) for name, df in db.items()})
    return spark.createDataFrame([(name, ",".join(columns), column) for name, pairs in found.items() for columns, column in pairs],
                                 "table_name string, determinant string, dependent string")
