"""Spellings of one brand get one key."""

import pytest

from small_tables import write_tables
from table_checks import assert_same_rows, data_root, duck_rows
from tessera.plans.brand_jobs import UNIFY_BRANDS_SQL, unify_brands
from tessera.sources.releases import current_release


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spellings_match_sql(spark, folder):
    folder = f"{data_root()}/{folder}"
    assert_same_rows(unify_brands(spark, folder).collect(), duck_rows(UNIFY_BRANDS_SQL, folder))


def test_a_brand_has_one_key(spark, tmp_path):
    names = ["Korvane", "Korvane", "KORVANE", "KORVANE", "Korvane ", "Kor vane", "kor  Vane", None, "", "  ", "Café", "Cafe\u0301", "Cafe", "Korvane\t"]
    folder = write_tables(spark, str(tmp_path / "shop"), {"shop_product": [(i, 1, name, "m", None, 1) for i, name in enumerate(names)]})
    out = f"file://{tmp_path}/out"
    got = {r.name: tuple(r)[1:] for r in unify_brands(spark, folder, out).collect()}
    assert got == {"Korvane": (2, "KORVANE", 3), "KORVANE": (2, "KORVANE", 3), "Korvane ": (1, "KORVANE", 3), "Kor vane": (1, "Kor vane", 4),
                   "kor  Vane": (1, "Kor vane", 4), "Cafe": (1, "Cafe", 1), "Cafe\u0301": (1, "Cafe\u0301", 2), "Café": (1, "Cafe\u0301", 2),
                   "Korvane\t": (1, "Korvane\t", 5)}
    release = current_release(spark, out)
    assert sorted(map(tuple, spark.read.parquet(f"{release}/brand.parquet").collect())) == [
        (1, "Cafe"), (2, "Cafe\u0301"), (3, "KORVANE"), (4, "Kor vane"), (5, "Korvane\t")]
    products = spark.read.parquet(f"{release}/shop_product.parquet").orderBy("product_id").collect()
    assert [r.brand_id for r in products] == [3, 3, 3, 3, 3, 4, 4, None, None, None, 2, 2, 1, 5]
