"""Table changes as transformations from one table snapshot to the next.

Parquet tables cannot be updated or deleted from in place, so every change
takes DataFrames and returns new ones; writing them to a new location makes
the change all-or-nothing.  Conditions follow SQL: a row is changed or
deleted only where the condition is true, never where it is null.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ids import assign_ids
from tessera.session import shared_dir
from tessera.schema import CASCADE, NOW, TODAY, TableSpec, children_of


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _holds(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def update_where(df: DataFrame, cond: Column, assignments: dict) -> DataFrame:
    """Set columns on the rows where ``cond`` is true; other rows are untouched."""
    hit = _holds(cond)
    return df.withColumns({
        c: F.when(hit, _as_column(v).cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, v in assignments.items()})


class DuplicateSourceKey(ValueError):
    """An update source carries a key more than once."""


class DeleteRefused(RuntimeError):
    """A delete would orphan rows whose reference restricts it."""


def update_from(df: DataFrame, source: DataFrame, on: list[str], assignments: dict[str, str],
                only_non_null: bool = False, key_is_unique: bool = False) -> DataFrame:
    """Set ``df`` columns from the matching ``source`` row; unmatched rows keep theirs.

    The source key must be unique, otherwise rows would multiply; a repeated
    key refuses the update.  Pass ``key_is_unique`` when the source is
    grouped on ``on`` already, to skip that check.  With ``only_non_null`` a
    null source value also keeps the old one.
    """
    if not key_is_unique:
        repeated = source.groupBy(*on).count().where(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise DuplicateSourceKey(f"update source repeats key {repeated[0].asDict()}")
    picked = source.select(*on, *[F.col(src).alias(f"_new_{tgt}")
                                  for tgt, src in assignments.items()],
                           F.lit(True).alias("_matched"))
    joined = df.join(picked, on, "left")
    new_values = {}
    for tgt in assignments:
        new = F.col(f"_new_{tgt}")
        use = F.col("_matched").isNotNull()
        if only_non_null:
            use = use & new.isNotNull()
        new_values[tgt] = F.when(use, new).otherwise(F.col(tgt))
    return joined.withColumns(new_values).select(*df.columns)


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows where ``cond`` is not true; a null condition keeps the row."""
    return df.where(~_holds(cond))


def _default_value(value, now: datetime, today: date) -> Column:
    if value == NOW:
        return F.lit(now).cast("timestamp_ntz")
    if value == TODAY:
        return F.lit(today)
    return F.lit(value)


def session_clock(spark: SparkSession) -> datetime:
    """The session's local time, read once; pass it on so a plan never re-reads the clock."""
    return spark.sql("SELECT localtimestamp() AS now").first()["now"]


def fill_defaults(df: DataFrame, spec: TableSpec, now: datetime | None = None,
                  today: date | None = None) -> DataFrame:
    """Replace nulls that stand for omitted values with the declared defaults.

    ``now`` is bound once (from the session clock when not given), so every
    row and every re-evaluation of the plan sees the same clock.
    """
    now = now or session_clock(df.sparkSession)
    today = today or now.date()
    return df.withColumns({
        c: F.coalesce(F.col(c), _default_value(v, now, today).cast(spec.type_of(c)))
        for c, v in spec.defaults if c in df.columns})


def complete_columns(df: DataFrame, spec: TableSpec, now: datetime | None = None,
                     today: date | None = None) -> DataFrame:
    """Shape rows given for a subset of columns into the table's full row.

    Omitted columns get their declared default, or null; given columns keep
    their values, explicit nulls included.  ``now`` is bound once, from the
    session clock when not given.
    """
    now = now or session_clock(df.sparkSession)
    today = today or now.date()
    defaults = dict(spec.defaults)
    cols = []
    for c, t in spec.columns:
        if c in df.columns:
            cols.append(F.col(c).cast(t).alias(c))
        elif c in defaults:
            cols.append(_default_value(defaults[c], now, today).cast(t).alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def next_id(existing: DataFrame, spec: TableSpec) -> DataFrame:
    """One row with the id after the largest existing one."""
    return existing.agg(F.coalesce(F.max(spec.key), F.lit(0)) + 1)


def number_batch(existing: DataFrame, batch: DataFrame, spec: TableSpec, arrival: list[Column],
                 now: datetime | None = None, start: int | None = None) -> DataFrame:
    """Full rows for a batch given without ids: ids continue after the largest existing id.

    New ids follow the batch's arrival order; omitted columns take their
    defaults with the single clock value ``now``.  Every use of the result looks up the
    largest existing id, unless ``start`` gives the first new one.
    """
    first = next_id(existing, spec).scalar() if start is None else start
    return complete_columns(assign_ids(batch, arrival, start=first, name=spec.key), spec, now)


def append_rows(existing: DataFrame, batch: DataFrame, spec: TableSpec, arrival: list[Column],
                now: datetime | None = None) -> DataFrame:
    """The table with a batch appended that was given without ids; see ``number_batch``."""
    return existing.select(*spec.column_names).unionByName(number_batch(existing, batch, spec, arrival, now))


def dependants(table: str, specs) -> list[str]:
    """The tables that refer to ``table``, directly or through others."""
    found = [table]
    for parent in found:
        found += {child.name for child, _ in children_of(parent, specs)} - set(found)
    return sorted(found[1:])


def reload_table(db: dict[str, DataFrame], specs, table: str, batch: DataFrame, arrival: list[Column],
                 now: datetime | None = None) -> dict[str, DataFrame]:
    """Empty ``table`` and all its dependants, then load ``batch`` into it with ids from 1.

    Whatever the references' delete actions are, no row of a dependant stays.  The batch
    comes without ids, which follow ``arrival``.  Returns all tables of ``db``; those that don't depend on
    ``table`` are unchanged.
    """
    spark = batch.sparkSession
    by_name = {s.name: s for s in specs}
    empty = {name: spark.createDataFrame([], by_name[name].struct) for name in [table, *dependants(table, specs)]}
    return {**db, **empty, table: append_rows(empty[table], batch, by_name[table], arrival, now)}


@dataclass
class DeleteOutcome:
    """Result of a delete: the remaining tables, the deleted keys and any blockers."""

    remaining: dict[str, DataFrame]
    deleted_keys: dict[str, DataFrame]
    blockers: DataFrame


def delete_blockers(db: dict[str, DataFrame], specs, table: str, doomed_keys: DataFrame,
                    exempt: dict[str, DataFrame] | None = None) -> DataFrame:
    """Child rows whose restrict or no-action reference forbids deleting ``doomed_keys``.

    ``doomed_keys`` has one column, the parent's key.  Children that are
    themselves being deleted (``exempt``: table to deleted keys) do not block.
    Result: table_name, row_id, column_name, parent_id; any row refuses the
    delete as a whole.
    """
    exempt = exempt or {}
    parent_key = doomed_keys.columns[0]
    frames = []
    for child, ref in children_of(table, specs):
        if ref.on_delete == CASCADE or child.name not in db:
            continue
        rows = db[child.name]
        hits = rows.join(doomed_keys.select(F.col(parent_key).alias(ref.column)),
                         ref.column, "left_semi")
        if child.name in exempt:
            hits = hits.join(exempt[child.name], child.key, "left_anti")
        frames.append(hits.select(F.lit(child.name).alias("table_name"),
                                  F.col(child.key).alias("row_id"),
                                  F.lit(ref.column).alias("column_name"),
                                  F.col(ref.column).alias("parent_id")).distinct())
    if not frames:
        return doomed_keys.sparkSession.createDataFrame(
            [], "table_name string, row_id bigint, column_name string, parent_id bigint")
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def delete_cascade(db: dict[str, DataFrame], specs, table: str, cond: Column) -> DeleteOutcome:
    """Delete the rows of ``table`` where ``cond`` is true and, transitively, the
    rows that reference deleted rows through a cascading reference.

    A dependant is deleted because its reference value is a deleted key, so
    repeated copies go with their original and unrelated rows stay.  Deleted
    key sets that lead to a further level are checkpointed to the shared
    folder, as each is used both to cut its table's dependants and to find
    the next level.  Restrict and no-action children of deleted rows, unless
    deleted themselves, are returned as blockers; the caller must refuse the
    delete if there are any.
    """
    by_name = {s.name: s for s in specs}
    spec = by_name[table]
    remaining = {table: delete_where(db[table], cond)}
    shared_dir(db[table].sparkSession)
    deleted = {table: db[table].where(_holds(cond)).select(spec.key).distinct().checkpoint()}
    frontier = [table]
    while frontier:
        parent = frontier.pop(0)
        parent_key = by_name[parent].key
        for child, ref in children_of(parent, specs):
            if ref.on_delete != CASCADE or child.name not in db:
                continue
            keys = deleted[parent].select(F.col(parent_key).alias(ref.column))
            base = remaining.get(child.name, db[child.name])
            remaining[child.name] = base.join(keys, ref.column, "left_anti")
            hit = db[child.name].join(keys, ref.column, "left_semi").select(child.key)
            if child.name in deleted:
                hit = hit.unionByName(deleted[child.name])
            hit = hit.distinct()
            # Only key sets that feed a further level are stored; leaves stay lazy.
            if any(r.on_delete == CASCADE and c.name in db
                   for c, r in children_of(child.name, specs)):
                hit = hit.checkpoint()
            deleted[child.name] = hit
            frontier.append(child.name)
    found = [delete_blockers(db, specs, name, keys, exempt=deleted)
             for name, keys in deleted.items()]
    blockers = found[0]
    for f in found[1:]:
        blockers = blockers.unionByName(f)
    return DeleteOutcome(remaining, deleted, blockers)
