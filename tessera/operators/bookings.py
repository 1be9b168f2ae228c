"""Bookings of a single room, first booked, first served.

Whether a booking stands depends on those decided before it, along the whole time line.  Yet
a booking with the smallest number among all undecided ones around it stands for sure, and it
refuses whatever overlaps it.  So all of these are decided at once, and the rest in further
rounds, of which few are needed unless each booking overlaps just the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_run_dir
from tessera.sources import write_and_reload


def double_bookings(bookings: DataFrame) -> DataFrame:
    """The refused ones among ``bookings`` (id, start, end): id and blocked_by.

    Decided by ascending id, a booking stands unless it overlaps one that stands already; ``end`` isn't part of it.  Ids are
    unique, and every booking ends after it starts.  ``blocked_by`` is the smallest id among the standing bookings that it overlaps.
    """
    spark = bookings.sparkSession
    folder, turn = new_run_dir(spark, "bookings"), 0

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_and_reload(spark, df, f"{folder}/{name}-{turn}")

    # Bookings are compared within the hours that they touch.
    cells = F.sequence(*(F.datediff(F.col(c), F.lit("1970-01-01")) * 24 + F.hour(c) for c in ("start", "end")))
    every = undecided = stored(bookings.select("id", "start", "end", F.explode(cells).alias("cell")), "cells")
    standing = None
    while not undecided.isEmpty():
        turn += 1
        lowest = undecided.groupBy("cell").agg(F.min("id").alias("lowest"))
        first = undecided.join(lowest, "cell").groupBy("id").agg(F.min("lowest").alias("lowest")).where("id = lowest").select("id")
        new = stored(undecided.join(first, "id", "left_semi"), "standing")
        standing = new if standing is None else standing.unionByName(new)
        decided = stored(_overlaps(undecided, new).select("id").distinct(), "decided")
        undecided = stored(undecided.join(decided, "id", "left_anti"), "undecided")
    if standing is None:
        return every.select("id", F.col("id").alias("blocked_by"))
    return _overlaps(every, standing).groupBy("id").agg(F.min("other").alias("blocked_by")).where("blocked_by < id")


def _overlaps(cells: DataFrame, standing: DataFrame) -> DataFrame:
    """id and other of every booking and each standing one that it overlaps, itself included.

    Standing bookings don't overlap, so a cell has few of them.
    """
    other = standing.select("cell", F.col("id").alias("other"), F.col("start").alias("from"), F.col("end").alias("until"))
    return cells.join(other, "cell").where("start < until AND end > from").select("id", "other")
