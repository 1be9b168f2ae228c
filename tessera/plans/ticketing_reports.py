"""Ticketing report jobs over a folder of ticketing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.shop_reports import write_reports
from tessera.reports import ticketing
from tessera.session import new_run_dir
from tessera.sources import Tables


def events_at_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events at every venue named like venue 1."""
    db = Tables(spark, data_dir)
    name = ticketing.venue_name_of(db["ticket_venue"], 1)
    return ticketing.events_at_venue(db["ticket_event"], db["ticket_venue"], name)


def ticket_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocation, tickets sold and tickets left per tier of event 1."""
    db = Tables(spark, data_dir)
    return ticketing.ticket_availability(db["ticket_tier"], db["ticket_purchase"], event_id=1)


def revenue_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue from stored purchase totals per event type."""
    db = Tables(spark, data_dir)
    return ticketing.revenue_by_event_type(db["ticket_event"], db["ticket_tier"],
                                           db["ticket_purchase"])


def top_selling_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten events with the most tickets sold."""
    db = Tables(spark, data_dir)
    return ticketing.top_selling_events(db["ticket_event"], db["ticket_tier"],
                                        db["ticket_purchase"], k=10)


def average_price_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean list price of tiers per venue, rounded to cents."""
    db = Tables(spark, data_dir)
    return ticketing.average_price_by_venue(db["ticket_venue"], db["ticket_event"],
                                            db["ticket_tier"])


def same_day_multi_event_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with tickets to several events on one date."""
    db = Tables(spark, data_dir)
    return ticketing.same_day_multi_event_customers(
        db["ticket_account"], db["ticket_purchase"], db["ticket_tier"], db["ticket_event"],
        more_than=1)


def approx_event_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct buying accounts per event."""
    db = Tables(spark, data_dir)
    return ticketing.approx_event_buyers(db["ticket_purchase"], db["ticket_tier"])


# The six ticketing reports in their customary order.
TICKETING_REPORTS = {
    "events_at_venue": events_at_venue,
    "ticket_availability": ticket_availability,
    "revenue_by_event_type": revenue_by_event_type,
    "top_selling_events": top_selling_events,
    "average_price_by_venue": average_price_by_venue,
    "same_day_multi_event_customers": same_day_multi_event_customers,
}


def ticketing_reports_run(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Run the six ticketing reports, write each, and list their row counts."""
    out_dir = out_dir or new_run_dir(spark, "ticketing-reports")
    return write_reports(spark, data_dir, TICKETING_REPORTS, out_dir)
