"""The ticketing reports: events, tiers, sales, revenue and prices.

Purchases are the largest table and one tier (a festival's fan zone) holds a
large share of them.  Every report therefore reduces purchases per
``ticket_type_id`` first; map-side partial aggregation collapses the hot
tier before the shuffle, and the joins to tiers and events that follow see
one row per tier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.money import SUM_MONEY, round_mean_half_away
from tessera.functions.text import name_order


def venue_name_of(venue: DataFrame, venue_id: int) -> Column:
    """The name of one venue, as a scalar subquery (null if there is none)."""
    return venue.where(F.col("venue_id") == venue_id).select("name").scalar()


def events_at_venue(event: DataFrame, venue: DataFrame, venue_name) -> DataFrame:
    """Events at every venue bearing exactly ``venue_name``; namesakes included."""
    qualifying = venue.where(F.col("name") == venue_name).select("venue_id")
    return (event.join(qualifying, "venue_id", "left_semi")
            .select("event_id", F.col("name").alias("event_name"), "event_date",
                    "event_time", "event_type"))


EVENTS_AT_VENUE_SQL = """
SELECT e.event_id, e.name AS event_name, e.event_date, e.event_time, e.event_type
FROM ticket_event e
WHERE e.venue_id IN (
    SELECT venue_id FROM ticket_venue
    WHERE name = (SELECT name FROM ticket_venue WHERE venue_id = 1))
"""


def ticket_availability(tier: DataFrame, purchase: DataFrame, event_id: int = 1,
                        collation: str | None = None) -> DataFrame:
    """Allocation, tickets sold and tickets left per tier of one event.

    Purchases are summed per tier before they meet the event's tiers, so one
    row per tier and task is shuffled however many purchases a tier has.
    """
    tiers = (tier.where(F.col("event_id") == event_id)
             .select("ticket_type_id", "type_name", "allocated_quantity"))
    sold = purchase.groupBy("ticket_type_id").agg(F.sum("quantity").alias("sold"))
    tickets_sold = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return (tiers.join(sold, "ticket_type_id", "left")
            .select("ticket_type_id", "type_name", "allocated_quantity",
                    tickets_sold.alias("tickets_sold"),
                    (F.col("allocated_quantity").cast("bigint") - tickets_sold)
                    .alias("tickets_available"))
            .orderBy(name_order("type_name", collation), F.asc("ticket_type_id")))


def _per_event(tier: DataFrame, per_tier: DataFrame, *measures: str) -> DataFrame:
    """Roll per-tier measures up to events through the tier table."""
    return (tier.select("ticket_type_id", "event_id")
            .join(per_tier, "ticket_type_id")
            .groupBy("event_id")
            .agg(*[F.sum(m).alias(m) for m in measures]))


def revenue_by_event_type(event: DataFrame, tier: DataFrame, purchase: DataFrame,
                          collation: str | None = None) -> DataFrame:
    """Stored purchase totals summed per exact event type; types without sales get 0."""
    per_tier = purchase.groupBy("ticket_type_id").agg(F.sum("total_price").alias("revenue"))
    per_event = _per_event(tier, per_tier, "revenue")
    return (event.select("event_id", "event_type")
            .join(per_event, "event_id", "left")
            .groupBy("event_type")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("total_revenue"))
            .orderBy(F.desc("total_revenue"), name_order("event_type", collation)))


def tickets_per_event(event: DataFrame, tier: DataFrame, purchase: DataFrame) -> DataFrame:
    """Tickets sold per event row, 0 for events without sales."""
    per_tier = purchase.groupBy("ticket_type_id").agg(F.sum("quantity").alias("tickets"))
    per_event = _per_event(tier, per_tier, "tickets")
    return (event.select("event_id", F.col("name").alias("event_name"))
            .join(per_event, "event_id", "left")
            .select("event_id", "event_name",
                    F.coalesce("tickets", F.lit(0)).cast("bigint").alias("total_tickets_sold")))


def top_selling_events(event: DataFrame, tier: DataFrame, purchase: DataFrame,
                       k: int = 10) -> DataFrame:
    """The k events with most tickets sold; ties go to the smaller event id.

    Sort plus limit plans as a per-partition top-k merged once, never a
    full sort of all events.
    """
    return (tickets_per_event(event, tier, purchase)
            .orderBy(F.desc("total_tickets_sold"), F.asc("event_id"))
            .limit(k))


def average_price_by_venue(venue: DataFrame, event: DataFrame, tier: DataFrame) -> DataFrame:
    """Unweighted mean list price of the tiers of each venue, rounded once to cents."""
    per_event = tier.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("tiers"), F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"))
    per_venue = (event.select("event_id", "venue_id")
                 .join(per_event, "event_id")
                 .groupBy("venue_id")
                 .agg(F.sum("price_sum").alias("price_sum"),
                      F.sum("price_count").alias("price_count")))
    return (venue.select("venue_id", F.col("name").alias("venue_name"))
            .join(per_venue, "venue_id")
            .select("venue_id", "venue_name",
                    round_mean_half_away(F.col("price_sum"), F.col("price_count"))
                    .alias("average_ticket_price"))
            .orderBy(F.desc_nulls_last("average_ticket_price"), F.asc("venue_id")))


def same_day_multi_event_customers(account: DataFrame, purchase: DataFrame, tier: DataFrame,
                                   event: DataFrame, more_than: int = 1,
                                   collation: str | None = None) -> DataFrame:
    """Accounts with tickets to more than ``more_than`` distinct events on one event date.

    Purchases shrink to distinct (account, tier) pairs before the joins, and
    to distinct (account, event) pairs after the tier join, so the distinct
    count becomes a plain count.
    """
    pairs = purchase.select("customer_id", "ticket_type_id").distinct()
    account_events = (pairs.join(tier.select("ticket_type_id", "event_id"), "ticket_type_id")
                      .select("customer_id", "event_id")
                      .distinct())
    dated = event.select("event_id", "event_date").where(F.col("event_date").isNotNull())
    counts = (account_events.join(dated, "event_id")
              .groupBy("customer_id", "event_date")
              .agg(F.count(F.lit(1)).alias("events_count"))
              .where(F.col("events_count") > more_than))
    return (account.select("customer_id", "first_name", "last_name")
            .join(counts, "customer_id")
            .select("customer_id", "first_name", "last_name", "event_date", "events_count")
            .orderBy("event_date", name_order("last_name", collation),
                     name_order("first_name", collation), "customer_id"))


def approx_event_buyers(purchase: DataFrame, tier: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buying accounts per event, from mergeable HLL sketches.

    One sketch is built per tier (map-side, so the hot tier costs one sketch
    per task), sketches are merged per event through the tier table, and
    the merged sketch is estimated.  ``lg_config_k = 14`` gives a relative
    standard error below 1%.
    """
    per_tier = (purchase.groupBy("ticket_type_id")
                .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")))
    return (tier.select("ticket_type_id", "event_id")
            .where(F.col("event_id").isNotNull())
            .join(per_tier, "ticket_type_id")
            .groupBy("event_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("buyers")))


def exact_event_buyers(purchase: DataFrame, tier: DataFrame) -> DataFrame:
    """Exact distinct buying accounts per event; the yardstick for the estimate."""
    return (purchase.select("customer_id", "ticket_type_id")
            .join(tier.select("ticket_type_id", "event_id").where(F.col("event_id").isNotNull()),
                  "ticket_type_id")
            .groupBy("event_id")
            .agg(F.count_distinct("customer_id").alias("buyers")))


__all__ = ["approx_event_buyers", "average_price_by_venue", "events_at_venue",
           "exact_event_buyers", "revenue_by_event_type",
           "same_day_multi_event_customers", "ticket_availability", "tickets_per_event",
           "top_selling_events", "venue_name_of"]
