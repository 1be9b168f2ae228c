"""Customers registered more than once: against SQL and on a few made-up customers."""

import pytest

from small_tables import write_tables
from table_checks import assert_same_rows, data_root, duck_rows
from tessera.plans.customer_jobs import CUSTOMER_MERGE_SQL, customer_merge
from tessera.schema import SPECS
from tessera.sources.releases import current_release


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_sql(spark, folder):
    folder = f"{data_root()}/{folder}"
    assert_same_rows(customer_merge(spark, folder).collect(), duck_rows(CUSTOMER_MERGE_SQL, folder))


def test_references_follow_the_kept_customer(spark, tmp_path):
    emails = {5: "ann@x.example", 2: " Ann@X.example ", 9: "ANN@x.example", 3: None, 4: None, 6: "", 7: "  ", 1: "bo@x.example", 8: "a nn@x.example"}
    tables = {name: [] for name in SPECS if name.startswith("shop_")}
    tables["shop_customer"] = [(i, f"F{i}", "L", email, None, "h") for i, email in emails.items()]
    tables["shop_order"] = [(i, who, None, "New", "s", None) for i, who in enumerate((5, 5, 9, 2, 77, 1, None))]
    tables["shop_setup"] = [(i, who, 1, None, None, "Accepted", "Full", None) for i, who in enumerate((9, 9, 9, 6))]
    out = f"file://{tmp_path}/out"
    got = customer_merge(spark, write_tables(spark, str(tmp_path / "shop"), tables), out)
    assert {tuple(r) for r in got.collect()} == {(5, 2, 2), (9, 2, 4)}

    def stored(name):
        return sorted(map(tuple, spark.read.parquet(f"{current_release(spark, out)}/{name}.parquet").collect()), key=str)

    assert stored("shop_customer") == sorted((r for r in tables["shop_customer"] if r[0] not in (5, 9)), key=str)
    assert [r[1] for r in stored("shop_order")] == [2, 2, 2, 2, 77, 1, None]
    assert [r[1] for r in stored("shop_setup")] == [2, 2, 2, 6]
