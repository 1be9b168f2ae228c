"""Load jobs: raw shop and ticketing extracts into validated, typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.rules import TIME_OF_DAY
from tessera.operators.load import load_tables, pad_event_times
from tessera.schema import SHOP_TABLES, TICKETING_TABLES, TableSpec
from tessera.session import new_run_dir

LOAD_COUNT_SCHEMA = ("table_name string, rows_read bigint, rows_repeated bigint, "
                     "rows_loaded bigint, rows_rejected bigint")

# Ticketing tables in load order: every parent before its children.
TICKETING_LOAD_ORDER = ("ticket_venue", "ticket_event", "ticket_tier", "ticket_account",
                        "ticket_purchase")


def load_counts(spark: SparkSession, counts) -> DataFrame:
    return spark.createDataFrame(
        [(c.table_name, c.rows_read, c.rows_repeated, c.rows_loaded, c.rows_rejected)
         for c in counts], LOAD_COUNT_SCHEMA)


def shop_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven shop tables, parents first; rejected rows go to quarantine."""
    out_dir = out_dir or new_run_dir(spark, "shop-load")
    return load_counts(spark, load_tables(spark, data_dir, SHOP_TABLES, out_dir))


def ticketing_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the five ticketing tables, event times padded to HH:mm:ss first."""
    out_dir = out_dir or new_run_dir(spark, "ticketing-load")
    by_name = {s.name: s for s in TICKETING_TABLES}
    specs = [by_name[n] for n in TICKETING_LOAD_ORDER]
    return load_counts(spark, load_tables(spark, data_dir, specs, out_dir,
                                      prepare={"ticket_event": pad_event_times}))


# ---------------------------------------------------------------- reference SQL


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _row_rule_sql(spec: TableSpec) -> str:
    fails = [f"{c} IS NULL" for c in spec.required]
    fails += [f"coalesce(({r}), true) = false" for r in spec.checks]
    fails += [f"({c} IS NOT NULL AND {c} NOT IN ({', '.join(_lit(x) for x in labels)}))"
              for c, labels in spec.enums]
    fails += [f"coalesce(length({c}) > {n}, false)" for c, n in spec.lengths]
    fails += [f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{TIME_OF_DAY[1:-2]}'))"
              for c in spec.time_of_day]
    return " OR ".join(fails) if fails else "false"


def load_sql(specs, sources: dict[str, str]) -> str:
    ctes, selects = [], []
    for spec in specs:
        n, key = spec.name, spec.key
        src = sources.get(n, n)
        ctes.append(f"{n}_d AS (SELECT DISTINCT * FROM {src})")
        ctes.append(
            f"{n}_k AS (SELECT *, ({_row_rule_sql(spec)}) OR ({key} IS NOT NULL AND "
            f"COUNT(*) OVER (PARTITION BY {key}) > 1) AS bad FROM {n}_d)")
        lost = []
        for cols in spec.unique:
            part = ", ".join(cols)
            present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            lost.append(f"(NOT bad AND {present} AND {key} <> "
                        f"MIN(CASE WHEN NOT bad THEN {key} END) OVER (PARTITION BY {part}))")
        refs = [f"({r.column} IS NOT NULL AND {r.column} NOT IN "
                f"(SELECT {dict((s.name, s.key) for s in specs)[r.parent]} FROM {r.parent}_l "
                f"WHERE {dict((s.name, s.key) for s in specs)[r.parent]} IS NOT NULL))"
                for r in spec.references]
        lost_expr = " OR ".join(lost) if lost else "false"
        ctes.append(f"{n}_u AS (SELECT *, {lost_expr} AS lost FROM {n}_k)")
        rejected = " OR ".join(["bad", "lost"] + refs)
        cols = ", ".join(spec.column_names)
        ctes.append(f"{n}_l AS (SELECT {cols} FROM {n}_u WHERE NOT ({rejected}))")
        selects.append(
            f"SELECT {_lit(n)} AS table_name, (SELECT COUNT(*) FROM {src}) AS rows_read, "
            f"(SELECT COUNT(*) FROM {src}) - (SELECT COUNT(*) FROM {n}_d) AS rows_repeated, "
            f"(SELECT COUNT(*) FROM {n}_l) AS rows_loaded, "
            f"(SELECT COUNT(*) FROM {n}_d) - (SELECT COUNT(*) FROM {n}_l) AS rows_rejected")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


SHOP_LOAD_SQL = load_sql(SHOP_TABLES, {})

TICKETING_LOAD_SQL = load_sql(
    [{s.name: s for s in TICKETING_TABLES}[n] for n in TICKETING_LOAD_ORDER],
    {"ticket_event": "(SELECT event_id, venue_id, name, event_date, "
                     "CASE WHEN regexp_full_match(event_time, '[0-9]{2}:[0-9]{2}') "
                     "THEN event_time || ':00' ELSE event_time END AS event_time, "
                     "event_type FROM ticket_event)"})
