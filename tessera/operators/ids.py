"""Consecutive surrogate keys in a fixed order, without a single-partition step.

A global ``row_number()`` window moves every row into one task.  Instead the
rows are range-partitioned on the ordering keys (the partitioner samples the
keys, so a hot leading key still spreads when later keys break its ties) and
sorted within each partition.  Each row's position inside its partition is
recorded, the tagged rows are checkpointed to the shared folder (so the
positions never change on recomputation or after a lost executor), and the
per-partition row counts, one row per partition, are turned into offsets.

When the ordering keys are a total order on the rows, the ids depend only on
that order, never on how the data happened to be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir

#: Rows of a range partition, about: it is sorted, and freed of copies, in one task's memory.
PARTITION_ROWS = 1 << 19
_POSITION_BITS = 33  # monotonically_increasing_id = partition index << 33 | row position


def assign_ids(df: DataFrame, order_by: list[Column], start: int | Column = 1,
               name: str = "new_id", partitions: int | None = None,
               drop_copies: bool = False) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order_by``.

    With ``drop_copies`` exact repeated rows are numbered once.  Copies share
    their ordering keys and so land in the same range partition; when
    ``order_by`` covers every column the de-duplication needs no shuffle of
    its own.
    """
    spark = df.sparkSession
    shared_dir(spark)
    # Adaptive execution would size the partitions by their compressed bytes, which may hold any number of rows.
    ranged = df.repartitionByRange(partitions or max(1, -(-df.count() // PARTITION_ROWS)), *order_by)
    if drop_copies:
        ranged = ranged.dropDuplicates()
    tagged = (ranged.sortWithinPartitions(*order_by)
              .withColumn("_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_tag"), _POSITION_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: the window below sees only as many rows as there
    # are partitions, and so does the broadcast of the offsets.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0))
                            .alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_tag") - F.shiftleft(F.col("_part"), _POSITION_BITS)
    return (tagged.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(name, (start_col + F.col("_offset") + position).cast("bigint"))
            .drop("_part", "_tag", "_offset"))
