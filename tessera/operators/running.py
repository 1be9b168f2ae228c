"""Running totals within groups of any size.

A window over a group moves the whole group into one task.  Here the rows are
range-partitioned on group and order instead, so a large group is cut into
pieces; totals run within each piece, and each piece starts from the sum of
the group's earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import shared_dir


def running_totals(df: DataFrame, group: str, order_by: list[Column], value: Column, name: str,
                   drop_copies: bool = False) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the row and those before it in its group.

    ``order_by`` should be a total order within a group: among rows that are equal in it, any may
    come first.  With ``drop_copies`` exact repeated rows count once; that costs no further shuffle.
    """
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(F.col(group), *order_by)
    if drop_copies:
        ranged = ranged.dropDuplicates()
    # Stored, so that a row's piece never changes.
    placed = ranged.withColumns({"_piece": F.spark_partition_id(), "_value": value}).checkpoint()
    pieces = placed.groupBy(group, "_piece").agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # A piece goes on with one earlier group at most, so there are no more offsets than pieces.
    offsets = pieces.select(group, "_piece", F.sum("_sum").over(earlier).alias("_before")).where("_before IS NOT NULL")
    within = Window.partitionBy(group, "_piece").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (placed.withColumn("_within", F.sum("_value").over(within)).join(F.broadcast(offsets), [group, "_piece"], "left")
            .select(*df.columns, (F.coalesce("_before", F.lit(0)) + F.col("_within")).alias(name)))
