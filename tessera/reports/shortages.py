"""Sales and rentals of more than there was: oversold ticket tiers and products rented out beyond stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import running_totals


def oversold_purchases(tier: DataFrame, purchase: DataFrame) -> DataFrame:
    """Purchases with tickets beyond their tier's allocation, first come first served.

    Served by date (those without one last), then by id.  ``tickets_over`` is how many of a
    purchase's tickets lie beyond the allocation.  Exact copies of a purchase count once; purchases
    of fewer than one ticket, of unknown tiers or of tiers without an allocation are left out.
    """
    tickets = purchase.where("quantity >= 1")
    # Most tiers aren't sold out: only the purchases of crowded ones are put in order.
    crowded = (tickets.groupBy("ticket_type_id").agg(F.sum("quantity").alias("sold"))
               .join(tier.select("ticket_type_id", "allocated_quantity"), "ticket_type_id")
               .where("sold > allocated_quantity").select("ticket_type_id", "allocated_quantity").distinct())
    order = [F.asc_nulls_last("purchase_date"), *(F.asc_nulls_last(c) for c in ("purchase_id", "customer_id", "quantity", "total_price"))]
    served = running_totals(tickets.join(crowded, "ticket_type_id"), "ticket_type_id", order, F.col("quantity").cast("long"), "served", True)
    over = F.least(F.col("served") - F.col("allocated_quantity"), F.col("quantity").cast("long"))
    return served.where("served > allocated_quantity").select("purchase_id", "ticket_type_id", "quantity", over.alias("tickets_over"))


OVERSOLD_PURCHASES_SQL = """
WITH served AS (
    SELECT p.*, t.allocated_quantity, SUM(p.quantity) OVER (
               PARTITION BY p.ticket_type_id ORDER BY p.purchase_date NULLS LAST, p.purchase_id ROWS UNBOUNDED PRECEDING) AS served
    FROM (SELECT DISTINCT * FROM ticket_purchase) p JOIN ticket_tier t USING (ticket_type_id)
    WHERE p.quantity >= 1 AND t.allocated_quantity IS NOT NULL)
SELECT purchase_id, ticket_type_id, quantity, CAST(least(served - allocated_quantity, quantity) AS BIGINT) AS tickets_over
FROM served WHERE served > allocated_quantity
"""


def rentals_beyond_stock(rent: DataFrame, product: DataFrame) -> DataFrame:
    """The longest stretches of time in which more items of a product were out than the shop has.

    A rental takes an item from pick-up until return, that moment not included; cancelled ones, those
    that don't return after pick-up and those of unknown products take none.  Negative stock counts as 0.
    ``items_missing`` is the largest excess within the stretch.
    """
    stock = product.select("product_id", F.greatest("stock_quantity", F.lit(0)).cast("long").alias("stock"))
    out = rent.where("NOT (status <=> 'Cancelled') AND return_date > pick_up_date").join(stock, "product_id")
    moments = F.inline(F.array(F.struct(F.col("pick_up_date").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("change"))))
    # One row for each moment at which the number of items out changes.
    changes = (out.select("product_id", "stock", moments).groupBy("product_id", "stock", "at")
               .agg(F.sum("change").alias("change")).where("change <> 0"))
    levels = running_totals(changes, "product_id", [F.col("at")], F.col("change"), "items_out")
    short, was_short = F.col("items_out") > F.col("stock"), F.col("items_out") - F.col("change") > F.col("stock")
    # Numbered by how many stretches have begun; a stretch's last moment is when it ends.
    stretches = running_totals(levels.where(short | was_short), "product_id", [F.col("at")], (short & ~was_short).cast("long"), "stretch")
    return stretches.groupBy("product_id", "stretch").agg(
        F.min("at").alias("short_from"), F.max("at").alias("short_until"),
        F.max(F.col("items_out") - F.col("stock")).alias("items_missing")).drop("stretch")
