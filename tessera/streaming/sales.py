"""Streaming totals over the purchase and order-line streams.

Each job reads a table folder as a file stream with its declared schema,
drops redelivered rows by their id (the rows are identical copies), keeps
running totals in Spark's state store and upserts the changed totals into
a Parquet table after every micro-batch.  Progress lives in the checkpoint
folder: a stopped job restarts from there, without losing or counting twice
any row.  No watermark is used, because late rows must still update their
totals, so the de-duplication state keeps every id seen; sessions built with
``build_session`` keep that state in RocksDB, on local disk instead of the
JVM heap.  A backlog is drained in micro-batches of a bounded number of files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.money import SUM_MONEY, line_amount
from tessera.schema import SHOP_ORDER_ITEM, TICKET_PURCHASE, TableSpec
from tessera.session import new_run_dir
from tessera.sources.files import is_file
from tessera.sources import read_table, table_path
from tessera.streaming.upsert import UpsertTable

TICKET_SALES_SCHEMA = "ticket_type_id bigint, tickets_sold bigint, revenue decimal(38,2)"
DAILY_SALES_SCHEMA = ("purchase_day date, event_type string, tickets bigint, "
                      "revenue decimal(38,2)")
ORDER_TOTALS_SCHEMA = "order_id bigint, total_amount decimal(38,2)"

# Files per micro-batch: a backlog is drained in bounded batches, each
# updating state and the upsert table, rather than in one batch of everything.
FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, path: str, spec: TableSpec,
                max_files_per_trigger: int | None = FILES_PER_BATCH) -> DataFrame:
    """A file stream over a table stored as a folder, or as one Parquet file."""
    reader = spark.readStream.schema(spec.struct)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def ticket_sales(purchases: DataFrame) -> DataFrame:
    """Tickets and revenue per tier over distinct purchases (stream or batch)."""
    return (purchases.dropDuplicates(["purchase_id"])
            .where(F.col("ticket_type_id").isNotNull())
            .groupBy("ticket_type_id")
            .agg(F.sum("quantity").cast("bigint").alias("tickets_sold"),
                 F.sum("total_price").cast(SUM_MONEY).alias("revenue")))


def daily_sales_by_event_type(purchases: DataFrame, tier: DataFrame,
                              event: DataFrame) -> DataFrame:
    """Tickets and revenue per purchase day and exact event type.

    Purchases are joined to the static tier and event tables; purchases
    without a date, a known tier or a known event are left out.
    """
    events = tier.select("ticket_type_id", "event_id").join(
        event.select("event_id", "event_type"), "event_id").select("ticket_type_id",
                                                                   "event_type")
    return (purchases.dropDuplicates(["purchase_id"])
            .where(F.col("purchase_date").isNotNull())
            .join(events, "ticket_type_id")
            .groupBy(F.to_date("purchase_date").alias("purchase_day"), "event_type")
            .agg(F.sum("quantity").cast("bigint").alias("tickets"),
                 F.sum("total_price").cast(SUM_MONEY).alias("revenue")))


def order_totals_from_lines(lines: DataFrame) -> DataFrame:
    """Order totals over distinct order lines (stream or batch)."""
    return (lines.dropDuplicates(["order_item_id"])
            .where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.sum(line_amount("quantity", "unit_price")).cast(SUM_MONEY)
                 .alias("total_amount")))


@dataclass
class StreamJob:
    query: StreamingQuery
    table: UpsertTable
    schema: str

    def result(self, spark: SparkSession) -> DataFrame:
        return self.table.current(spark, spark.createDataFrame([], self.schema).schema)


def start(totals: DataFrame, keys: list[str], schema: str, table_dir: str, checkpoint_dir: str,
          available_now: bool = True, processing_time: str | None = None,
          compact_every: int | None = 100) -> StreamJob:
    """Start a streaming aggregation that upserts its changed totals into ``table_dir``.

    Every ``compact_every`` batches the table is folded into a snapshot.
    """
    table = UpsertTable(table_dir, keys, compact_every)
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(table.write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return StreamJob(writer.start(), table, schema)


def _folders(spark: SparkSession, label: str, out_dir: str | None) -> tuple[str, str]:
    out_dir = out_dir or new_run_dir(spark, label)
    return f"{out_dir}/table", f"{out_dir}/checkpoint"


def _run_to_end(spark: SparkSession, job: StreamJob) -> DataFrame:
    job.query.awaitTermination()
    if job.query.exception() is not None:
        raise job.query.exception()
    return job.result(spark)


def ticket_sales_stream(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Stream the purchase table to its end and return the per-tier totals table."""
    table_dir, ckpt = _folders(spark, "ticket-sales-stream", out_dir)
    stream = read_stream(spark, table_path(data_dir, "ticket_purchase"), TICKET_PURCHASE)
    job = start(ticket_sales(stream), ["ticket_type_id"], TICKET_SALES_SCHEMA, table_dir, ckpt)
    return _run_to_end(spark, job)


def daily_sales_by_event_type_stream(spark: SparkSession, data_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Stream the purchase table against the tier and event tables; return the day totals."""
    table_dir, ckpt = _folders(spark, "daily-sales-stream", out_dir)
    stream = read_stream(spark, table_path(data_dir, "ticket_purchase"), TICKET_PURCHASE)
    totals = daily_sales_by_event_type(stream, read_table(spark, data_dir, "ticket_tier"),
                                       read_table(spark, data_dir, "ticket_event"))
    job = start(totals, ["purchase_day", "event_type"], DAILY_SALES_SCHEMA, table_dir, ckpt)
    return _run_to_end(spark, job)


def order_totals_stream(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Stream the order-line table and return the per-order totals table."""
    table_dir, ckpt = _folders(spark, "order-totals-stream", out_dir)
    stream = read_stream(spark, table_path(data_dir, "shop_order_item"), SHOP_ORDER_ITEM)
    job = start(order_totals_from_lines(stream), ["order_id"], ORDER_TOTALS_SCHEMA,
                table_dir, ckpt)
    return _run_to_end(spark, job)


TICKET_SALES_STREAM_SQL = """
SELECT ticket_type_id, CAST(SUM(quantity) AS BIGINT) AS tickets_sold,
       CAST(SUM(total_price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM ticket_purchase) p
WHERE ticket_type_id IS NOT NULL
GROUP BY ticket_type_id
"""

DAILY_SALES_BY_EVENT_TYPE_STREAM_SQL = """
SELECT CAST(p.purchase_date AS DATE) AS purchase_day, e.event_type,
       CAST(SUM(p.quantity) AS BIGINT) AS tickets,
       CAST(SUM(p.total_price) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT * FROM ticket_purchase) p
JOIN ticket_tier t ON t.ticket_type_id = p.ticket_type_id
JOIN ticket_event e ON e.event_id = t.event_id
WHERE p.purchase_date IS NOT NULL
GROUP BY 1, 2
"""

ORDER_TOTALS_STREAM_SQL = """
SELECT order_id,
       CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(38,2)) AS total_amount
FROM (SELECT DISTINCT * FROM shop_order_item) i
WHERE order_id IS NOT NULL
GROUP BY order_id
"""
