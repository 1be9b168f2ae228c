"""An upsert table on plain Parquet, fed by ``foreachBatch``.

A streaming aggregation in update mode emits, per micro-batch, the groups
whose totals changed, each with its full running total.  The sink writes
those rows to ``<table>/log/batch_id=<n>``; rewriting a batch after a
restart overwrites its folder, so a replayed batch is never counted twice.
The current table is the newest row per key.

``compact`` folds everything up to the newest batch into a snapshot,
``<table>/snapshot/batch_id=<n>``.  Readers then take the newest snapshot
plus only the log batches after it, both only if their write was committed, so a
long-running stream does not make every read scan its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.files import is_complete, mark_complete, names


class UpsertTable:
    def __init__(self, path: str, keys: list[str], compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = keys
        self.compact_every = compact_every

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/snapshot"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: store this batch's changed rows."""
        self._write(batch, f"{self.log_path}/batch_id={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch.sparkSession, batch.schema)

    @staticmethod
    def _write(rows: DataFrame, path: str) -> None:
        rows.write.mode("overwrite").parquet(path)
        mark_complete(rows.sparkSession, path)

    @staticmethod
    def _batches(spark: SparkSession, path: str, after: int = -1) -> list[int]:
        """The ids of the batch folders after a batch, ascending, complete or not."""
        ids = (int(n.split("=")[1]) for n in names(spark, path) if n.startswith("batch_id="))
        return sorted(i for i in ids if i > after)

    def _snapshot(self, spark: SparkSession) -> int:
        """The batch of the newest complete snapshot; -1 if there is none."""
        newest_first = reversed(self._batches(spark, self.snapshot_path))
        return next((i for i in newest_first if is_complete(spark, f"{self.snapshot_path}/batch_id={i}")), -1)

    def _log(self, spark: SparkSession, after: int) -> list[int]:
        return [i for i in self._batches(spark, self.log_path, after) if is_complete(spark, f"{self.log_path}/batch_id={i}")]

    def _newest_rows(self, rows: DataFrame, schema: T.StructType) -> DataFrame:
        values = [c for c in schema.fieldNames() if c not in self.keys]
        newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id"))
        return (rows.groupBy(*self.keys).agg(newest.alias("_row"))
                .select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
                .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The newest row per key; one shuffle on the keys."""
        since = self._snapshot(spark)
        parts = [spark.read.option("basePath", folder).parquet(*[f"{folder}/batch_id={i}" for i in ids])
                 for folder, ids in ((self.snapshot_path, [since] if since >= 0 else []),
                                     (self.log_path, self._log(spark, since)))
                 if ids]
        if not parts:
            return spark.createDataFrame([], schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return self._newest_rows(rows, schema)

    def compact(self, spark: SparkSession, schema: T.StructType) -> None:
        """Write the current table as a snapshot at the newest batch id.

        A snapshot that a stop left incomplete counts for nothing and is
        written again; a complete one stays as it is when its batch is replayed.
        """
        log = self._log(spark, self._snapshot(spark))
        if log:
            self._write(self.current(spark, schema), f"{self.snapshot_path}/batch_id={log[-1]}")
