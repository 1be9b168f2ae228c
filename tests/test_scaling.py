"""Work that must not gather in one task, nor move rows that keep all rules."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import ids, integrity
from tessera.operators.integrity import foreign_key_violations, primary_key_violations, unique_violations, validation_summary
from tessera.operators.load import check_rows
from tessera.plans.reseed_jobs import renumber
from tessera.schema import SHOP_TABLES, SPECS
from tessera.sources import Tables
from tests.test_plans import plan_of


@pytest.fixture
def small_broadcasts(spark):
    """Only tables of a few kilobytes are broadcast, as if all others were large."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "8k")
    yield
    spark.conf.set(name, before)


def test_rows_with_good_references_are_not_shuffled(spark, sf001, small_broadcasts):
    db = Tables(spark, sf001).as_dict([s.name for s in SHOP_TABLES])
    found = foreign_key_violations(db, SHOP_TABLES)
    assert "SortMergeJoin" not in plan_of(found) and found.count() > 0


def test_numbered_partitions_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(ids, "PARTITION_ROWS", 100)
    numbered = ids.assign_ids(spark.range(2000).withColumn("a", F.col("id") % 3), [F.col("a"), F.col("id")])
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 200


def test_a_load_moves_only_offending_values(spark, sf001, small_broadcasts):
    db = Tables(spark, sf001)
    parents = db.as_dict(["shop_order", "shop_product"])
    checked = check_rows(db["shop_order_item"], SPECS["shop_order_item"], parents, {n: SPECS[n].key for n in parents})
    assert "SortMergeJoin" not in plan_of(checked) and checked.where(F.size("_reasons") > 0).count() > 0


def test_renumbering_joins_id_maps_by_their_size(spark, sf001, small_broadcasts):
    specs = [SPECS[n] for n in ("ticket_venue", "ticket_event", "ticket_tier")]
    tables, _ = renumber(Tables(spark, sf001).as_dict([s.name for s in specs]), specs)
    assert "SortMergeJoin" not in plan_of(tables["ticket_tier"])


def test_validation_does_not_shuffle_rows_with_good_references(spark, sf001, small_broadcasts):
    db = Tables(spark, sf001).as_dict([s.name for s in SHOP_TABLES])
    assert "SortMergeJoin" not in plan_of(validation_summary(db, SHOP_TABLES))


def test_keys_are_grouped_in_partitions_of_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(integrity, "PARTITION_ROWS", 100)
    spec = next(s for s in SPECS.values() if s.unique)
    twice = spark.range(2000).select(*((F.col("id") % 1000).alias(c) for c in {spec.key, *(c for u in spec.unique for c in u)}))
    for found in (primary_key_violations({spec.name: twice}, [spec]), unique_violations({spec.name: twice}, [spec])):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) % 1000 == 0 and 0 < max(sizes) <= 100
