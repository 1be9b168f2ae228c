"""Validated loads: raw extracts in, typed tables and a quarantine out.

Each table is read with its declared schema (a mismatch fails the load),
exact repeated rows are dropped, and every remaining row is checked:

1. row rules: required columns, check predicates, enum labels, length limits
   and time-of-day text;
2. key: a key value carried by several remaining rows rejects all of them;
3. unique sets: among rows that pass 1-2, a repeated value keeps only the row
   with the smallest key;
4. references: parents are loaded first, and a row whose reference matches
   no *loaded* parent row is rejected.

Loaded rows and rejected rows (with their reasons and the row as JSON) are
written to separate locations under an output folder; the input is never
touched.  The steps are deterministic, so rerunning into the same folder
after a stop rewrites the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.rules import pad_time
from tessera.operators.dedup import drop_exact_copies
from tessera.operators.integrity import broken_rule_reasons, missing_references, row_rules
from tessera.parallel import dependency_levels, run_all
from tessera.session import new_run_dir, shared_dir
from tessera.schema import TableSpec
from tessera.sources import read_table, write_and_reload, write_table


@dataclass
class LoadCount:
    table_name: str
    rows_read: int
    rows_repeated: int
    rows_loaded: int
    rows_rejected: int


def _append(reasons: Column, failed: Column, reason: str) -> Column:
    return F.when(failed, F.array_append(reasons, F.lit(reason))).otherwise(reasons)


def _flag_matches(df: DataFrame, hits: DataFrame, columns: list[str], flag: str, keep=()) -> DataFrame:
    """Left-join a (normally small) set of offending values and mark matching rows.

    ``hits`` holds distinct values of ``columns``, and columns to ``keep``.  It is stored, so
    its size is known: when small it is broadcast, and the checked table itself
    is not shuffled; null values never match.
    """
    renamed = hits.select(*[F.col(c).alias(f"_hit_{c}") for c in columns],
                          *keep, F.lit(True).alias(flag))
    cond = None
    for c in columns:
        term = df[c] == renamed[f"_hit_{c}"]
        cond = term if cond is None else cond & term
    return (df.join(renamed, cond, "left")
            .drop(*[f"_hit_{c}" for c in columns])
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def check_rows(df: DataFrame, spec: TableSpec, loaded_parents: dict[str, DataFrame],
               parent_keys: dict[str, str]) -> DataFrame:
    """Rows of ``df`` (already free of exact copies) with an array of rejection reasons.

    Every rule that looks across rows is first reduced to the small set of
    offending keys or values with a narrow aggregate (map-side partial
    aggregation, only the grouped columns shuffle), and that set is stored and
    joined back.  Where it is too large to broadcast, the join shuffles full rows.
    """
    key, spark = spec.key, df.sparkSession
    checked = df.withColumn("_reasons", broken_rule_reasons(row_rules(spec)))

    repeated_keys = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                     .where(F.col("count") > 1).select(key))
    repeated_keys = write_and_reload(spark, repeated_keys, new_run_dir(spark, "repeated"))
    checked = _flag_matches(checked, repeated_keys, [key], "_repeated")
    checked = checked.withColumn(
        "_reasons", _append(F.col("_reasons"), F.col("_repeated"), "primary_key: repeated"))

    # Only rows that passed so far compete for a unique value; every set is
    # checked against the same survivors, and the smallest key keeps the value.
    checked = checked.withColumn("_survivor", F.size(F.col("_reasons")) == 0)
    survivors = checked.where(F.col("_survivor"))
    for columns in spec.unique:
        cols = list(columns)
        contested = (survivors.dropna(subset=cols).groupBy(*cols)
                     .agg(F.count(F.lit(1)).alias("_n"), F.min(key).alias("_keeper"))
                     .where(F.col("_n") > 1))
        contested = write_and_reload(spark, contested.drop("_n"), new_run_dir(spark, "contested"))
        flag = "_contested_" + "_".join(cols)
        checked = _flag_matches(checked, contested, cols, flag, keep=["_keeper"])
        keeps = F.coalesce(F.col(key) == F.col("_keeper"), F.lit(False))
        checked = checked.withColumn(flag, F.col(flag) & ~keeps & F.col("_survivor")).drop("_keeper")
        checked = checked.withColumn(
            "_reasons", _append(F.col("_reasons"), F.col(flag), f"unique: {','.join(cols)}"))
    for ref in spec.references:
        parent = loaded_parents.get(ref.parent)
        if parent is None:
            continue
        missing = missing_references(df, ref.column, parent, parent_keys[ref.parent])
        flag = f"_orphan_{ref.column}"
        checked = _flag_matches(checked, missing.withColumnRenamed("ref", ref.column),
                                [ref.column], flag)
        checked = checked.withColumn(
            "_reasons", _append(F.col("_reasons"), F.col(flag), f"foreign_key: {ref.column}"))
    return checked.select(*df.columns, "_reasons")


def load_table(spark: SparkSession, data_dir: str, spec: TableSpec, out_dir: str,
               loaded: dict[str, DataFrame], parent_keys: dict[str, str],
               prepare=None) -> LoadCount:
    """Load one table into ``out_dir/<name>.parquet``, quarantining rejected rows."""
    raw = read_table(spark, data_dir, spec.name, spec=spec, strict=True)
    if prepare is not None:
        raw = prepare(raw)
    rows_read = raw.count()
    # The de-duplicated rows feed several checks: store them once, so copy
    # removal, which shuffles full rows, is not repeated by each branch.
    shared_dir(spark)
    deduped = drop_exact_copies(raw).checkpoint()
    ok = F.size(F.col("_reasons")) == 0
    totals = Observation()
    checked = (check_rows(deduped, spec, loaded, parent_keys)
               .observe(totals, F.count(F.lit(1)).alias("rows"), F.count_if(ok).alias("good")).checkpoint())
    table_path = f"{out_dir}/{spec.name}.parquet"
    rejected = checked.where(~ok).select(
        F.col(spec.key).alias("row_id"), F.col("_reasons").alias("reasons"),
        F.to_json(F.struct(*spec.column_names)).alias("row"))
    run_all({
        "loaded": lambda: write_table(checked.where(ok).select(*spec.column_names), table_path),
        "rejected": lambda: write_table(rejected, f"{out_dir}/quarantine/table_name={spec.name}"),
    })
    loaded[spec.name] = spark.read.schema(spec.struct).parquet(table_path)
    rows, good = totals.get["rows"], totals.get["good"]
    return LoadCount(spec.name, rows_read, rows_read - rows, good, rows - good)


def load_tables(spark: SparkSession, data_dir: str, specs, out_dir: str,
                prepare: dict | None = None) -> list[LoadCount]:
    """Load tables parents first.

    Tables whose parents are all loaded are loaded side by side, one Spark
    job per table; a child starts only after every parent it references has
    been written.  Counts come back in the order of ``specs``.
    """
    loaded: dict[str, DataFrame] = {}
    parent_keys = {s.name: s.key for s in specs}
    prepare = prepare or {}
    counts: dict[str, LoadCount] = {}
    for level in dependency_levels(specs):
        counts.update(run_all({
            spec.name: (lambda spec=spec: load_table(spark, data_dir, spec, out_dir, loaded,
                                                     parent_keys, prepare.get(spec.name)))
            for spec in level}))
    return [counts[spec.name] for spec in specs]


def pad_event_times(df: DataFrame) -> DataFrame:
    """``HH:mm`` event times become ``HH:mm:00`` before any check."""
    return df.withColumn("event_time", pad_time("event_time"))
