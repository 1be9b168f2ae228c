import pytest
from pyspark.sql import functions as F

from tessera.plans import derived_jobs, normalize_jobs as nj
from tessera.reports import derived
from tessera.sources import Tables

from table_checks import assert_same_rows, duck_rows, odd_dir

CASES = {
    "order_totals": (derived_jobs.order_totals, derived.ORDER_TOTALS_SQL),
    "rent_totals": (derived_jobs.rent_totals, derived.RENT_TOTALS_SQL),
    "buy_in_profit": (derived_jobs.buy_in_profit, derived.BUY_IN_PROFIT_SQL),
    "sold_buy_ins": (derived_jobs.sold_buy_ins, derived.SOLD_BUY_INS_SQL),
    "shop_views_register": (derived_jobs.shop_views_register, derived_jobs.SHOP_VIEWS_REGISTER_SQL),
    "extract_brand": (nj.extract_brand, nj.EXTRACT_BRAND_SQL),
    "product_v2": (nj.product_v2, nj.PRODUCT_V2_SQL),
    "add_brand_key_column": (nj.add_brand_key_column, nj.ADD_BRAND_KEY_COLUMN_SQL),
    "drop_derived_columns": (nj.drop_derived_columns, nj.DROP_DERIVED_COLUMNS_SQL),
    "brand_key_constraint_check": (nj.brand_key_constraint_check,
                                   nj.BRAND_KEY_CONSTRAINT_CHECK_SQL),
    "model_brand_dependency": (nj.model_brand_dependency, nj.MODEL_BRAND_DEPENDENCY_SQL),
    "normal_form_audit": (nj.normal_form_audit, nj.NORMAL_FORM_AUDIT_SQL),
    "reconcile_order_totals": (nj.reconcile_order_totals, nj.RECONCILE_ORDER_TOTALS_SQL),
    "reconcile_rent_totals": (nj.reconcile_rent_totals, nj.RECONCILE_RENT_TOTALS_SQL),
    "reconcile_buy_in_profit": (nj.reconcile_buy_in_profit, nj.RECONCILE_BUY_IN_PROFIT_SQL),
    "category_name_collisions": (nj.category_name_collisions, nj.CATEGORY_NAME_COLLISIONS_SQL),
    "shop_normalize": (nj.shop_normalize, nj.SHOP_NORMALIZE_SQL),
    "normalized_validation": (nj.normalized_validation, nj.NORMALIZED_VALIDATION_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, name):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd-row tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), duck_rows(sql, folder))


def test_brand_key_joins_back_to_every_brand_text(spark, sf001):
    product = Tables(spark, sf001)["shop_product"]
    brand = nj.brands(product)
    v2 = nj.products_with_brand_key(product, brand)
    restored = (v2.join(brand, "brand_id", "left")
                .select("product_id", F.col("name").alias("brand")))
    assert restored.exceptAll(product.select("product_id", "brand")).count() == 0
    assert v2.count() == product.count()
    assert v2.columns == ["product_id", "category_id", "brand_id", "model", "price",
                          "stock_quantity"]


def test_views_are_queryable_from_sql(spark, sf001):
    derived_jobs.register_views(Tables(spark, sf001))
    derived_jobs.register_views(Tables(spark, sf001))
    n = spark.sql("SELECT COUNT(*) FROM order_totals").first()[0]
    assert n == derived_jobs.order_totals(spark, sf001).count()


def test_normalized_validation_matches_the_written_migration(spark, sf001):
    from tessera.operators import integrity
    from tessera.schema import NORMALIZED_SPECS, NORMALIZED_TABLES
    from tessera.session import new_run_dir
    out = new_run_dir(spark, "normalize-check")
    nj.shop_normalize(spark, sf001, out)
    stored = {s.name: spark.read.parquet(f"{out}/normalized/{s.name}.parquet")
              for s in NORMALIZED_TABLES}
    written = integrity.validation_summary(stored, NORMALIZED_TABLES, NORMALIZED_SPECS)
    lazy = nj.normalized_validation(spark, sf001)
    assert_same_rows(lazy.collect(), written.collect())
    checks = {(r.table_name, r.check) for r in lazy.collect()}
    assert ("shop_category", "unique") in checks
    assert all(t != "brand" or c != "unique" for t, c in checks)
    assert_same_rows(spark.read.parquet(f"{out}/validation.parquet").collect(), lazy.collect())
