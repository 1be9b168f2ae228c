"""Renumbering jobs: reload tables with ids restarted at 1 and references rewritten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.changes import reload_table
from tessera.operators.ids import assign_ids
from tessera.parallel import run_all
from tessera.plans.load_jobs import TICKETING_LOAD_ORDER
from tessera.schema import SPECS, TableSpec
from tessera.session import new_run_dir
from tessera.sources import Tables, write_and_reload
from tessera.sources.releases import publish


def _row_order(spec: TableSpec):
    """First column ascending, ties broken by the remaining columns in table order."""
    return [F.asc_nulls_last(c) for c in spec.column_names]


def unique_id_map(numbered: DataFrame, key: str) -> DataFrame:
    """old id -> new id for old ids carried by exactly one row; others have no entry."""
    return (numbered.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_rows"), F.min("_new_id").alias("_mapped"))
            .where(F.col("_rows") == 1)
            .select(F.col(key).alias("_old"), "_mapped"))


def renumber(db: dict[str, DataFrame], specs: list[TableSpec]):
    """Renumber every table 1..n and rewrite references to the new ids.

    ``specs`` lists parents before children.  Exact repeated rows count
    once.  A reference to an unknown parent, or to an old id several parent
    rows carry, becomes null.  Returns (tables with new ids, id pairs).
    """
    # The tables are numbered independently, so their numbering jobs run side by side.
    numbered = run_all({spec.name: (lambda spec=spec: assign_ids(
        db[spec.name], _row_order(spec), start=1, name="_new_id", drop_copies=True))
        for spec in specs})
    maps, pairs = {}, []
    for spec in specs:
        rows = numbered[spec.name]
        if any(ref.parent == spec.name for child in specs for ref in child.references):
            # Stored, so that joins with it are planned by its true size.
            maps[spec.name] = write_and_reload(rows.sparkSession, unique_id_map(rows, spec.key), new_run_dir(rows.sparkSession, "id-map"))
        pairs.append(rows.select(F.lit(spec.name).alias("table_name"),
                                 F.col(spec.key).alias("old_id"),
                                 F.col("_new_id").alias("new_id")))
    tables = {}
    for spec in specs:
        rows = numbered[spec.name].withColumn(spec.key, F.col("_new_id"))
        for ref in spec.references:
            mapping = maps[ref.parent].withColumnRenamed("_old", ref.column)
            rows = (rows.join(mapping, ref.column, "left")
                    .withColumn(ref.column, F.col("_mapped"))
                    .drop("_mapped"))
        tables[spec.name] = rows.select(*spec.column_names)
    result = pairs[0]
    for p in pairs[1:]:
        result = result.unionByName(p)
    return tables, result


def ticketing_reseed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reload the five ticketing tables, all together, with ids restarted at 1.

    They are published in ``out_dir`` as one release, together with the id pairs
    (``id_map``), which are returned; a stop midway leaves the release before in place.
    """
    specs = [SPECS[n] for n in TICKETING_LOAD_ORDER]
    db = Tables(spark, data_dir).as_dict(list(TICKETING_LOAD_ORDER))
    tables, pairs = renumber(db, specs)
    release = publish(spark, {**tables, "id_map": pairs}, out_dir or new_run_dir(spark, "ticketing-reseed"))
    return spark.read.schema(pairs.schema).parquet(f"{release}/id_map.parquet")


def truncate_reload(db: dict[str, DataFrame], specs, table: str, batch: DataFrame, arrival: list[Column], out_dir: str) -> DataFrame:
    """Empty a table with all that depend on it, load a new batch with ids from 1, and count the rows.

    All tables of ``db`` are published in ``out_dir`` as one release.  Returns table_name,
    rows_before, rows_after and highest_id, the largest id afterwards.
    """
    spark = batch.sparkSession
    release = publish(spark, reload_table(db, specs, table, batch, arrival), out_dir)
    counts = None
    for spec in specs:
        after = spark.read.schema(spec.struct).parquet(f"{release}/{spec.name}.parquet")
        row = (db[spec.name].agg(F.count(F.lit(1)).alias("rows_before"))
               .crossJoin(after.agg(F.count(F.lit(1)).alias("rows_after"), F.max(spec.key).alias("highest_id")))
               .select(F.lit(spec.name).alias("table_name"), "*"))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def _reseed_sql() -> str:
    parts = []
    for name in TICKETING_LOAD_ORDER:
        spec = SPECS[name]
        order = ", ".join(f"{c} NULLS LAST" for c in spec.column_names)
        parts.append(f"SELECT '{name}' AS table_name, {spec.key} AS old_id, "
                     f"ROW_NUMBER() OVER (ORDER BY {order}) AS new_id "
                     f"FROM (SELECT DISTINCT * FROM {name}) d")
    return "\nUNION ALL\n".join(parts)


TICKETING_RESEED_SQL = _reseed_sql()
