"""A scripted ticketing session: inserts, updates, deletes, then the reports.

The session inserts a venue and an account, raises the capacity of every
venue sharing a given venue's name, moves one event's start time, deletes
the two inserted rows again (refusing if anything references them) and runs
the six ticketing reports over the changed state.  Each state is written to
its own folder before the next step reads it, so a failure never leaves a
half-changed table behind.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import changes
from tessera.parallel import run_all
from tessera.reports import ticketing
from tessera.schema import TICKET_ACCOUNT, TICKET_VENUE, TICKETING_TABLES, TableSpec
from tessera.session import new_run_dir
from tessera.sources import Tables, literal_rows, write_and_reload, write_table


@dataclass
class ScenarioChanges:
    """What the session inserts and changes."""

    new_venue: dict
    new_account: dict
    capacity_of_venue_named_like: int
    new_capacity: int
    event_id: int
    new_event_time: str
    now: datetime


def insert_rows(spark: SparkSession, existing: DataFrame, rows: list[dict], spec: TableSpec,
                now: datetime) -> DataFrame:
    """Append literal rows given for a subset of columns; ids continue after the largest.

    Rows keep their given order (a DataFrame built from a local list keeps
    it in partition and position order); omitted columns take their defaults.
    """
    batch = literal_rows(spark, spec, rows).withColumn("_arrival",
                                                       F.monotonically_increasing_id())
    return changes.append_rows(existing, batch, spec, [F.col("_arrival")], now)


def _reports(db: dict[str, DataFrame], venue_id: int) -> dict[str, DataFrame]:
    venue, event = db["ticket_venue"], db["ticket_event"]
    account, tier, purchase = db["ticket_account"], db["ticket_tier"], db["ticket_purchase"]
    return {
        "events_at_venue": ticketing.events_at_venue(
            event, venue, ticketing.venue_name_of(venue, venue_id)),
        "ticket_availability": ticketing.ticket_availability(tier, purchase, event_id=1),
        "revenue_by_event_type": ticketing.revenue_by_event_type(event, tier, purchase),
        "top_selling_events": ticketing.top_selling_events(event, tier, purchase, k=10),
        "average_price_by_venue": ticketing.average_price_by_venue(venue, event, tier),
        "same_day_multi_event_customers": ticketing.same_day_multi_event_customers(
            account, purchase, tier, event, more_than=1),
    }


def run_change_scenario(spark: SparkSession, data_dir: str, plan: ScenarioChanges,
                        out_dir: str | None = None) -> DataFrame:
    """Run the session; returns one row per step: step, subject, row_count."""
    out_dir = out_dir or new_run_dir(spark, "ticketing-scenario")
    db = Tables(spark, data_dir).as_dict([s.name for s in TICKETING_TABLES])
    log = []

    # The two inserts, the two updates and the two deletes are independent
    # pairs: each pair runs side by side, and each state is stored before the
    # next step reads it.
    inserted = run_all({
        "ticket_venue": lambda: write_and_reload(
            spark, insert_rows(spark, db["ticket_venue"], [plan.new_venue], TICKET_VENUE,
                               plan.now), f"{out_dir}/1-insert/ticket_venue.parquet"),
        "ticket_account": lambda: write_and_reload(
            spark, insert_rows(spark, db["ticket_account"], [plan.new_account], TICKET_ACCOUNT,
                               plan.now), f"{out_dir}/1-insert/ticket_account.parquet"),
    })
    venue, account = inserted["ticket_venue"], inserted["ticket_account"]
    new_venue_id = venue.agg(F.max("venue_id")).first()[0]
    new_account_id = account.agg(F.max("customer_id")).first()[0]
    log += [("insert", "ticket_venue", venue.count()),
            ("insert", "ticket_account", account.count())]

    name = ticketing.venue_name_of(venue, plan.capacity_of_venue_named_like)
    renamed = F.coalesce(F.col("name") == name, F.lit(False))
    moved = F.col("event_id") == plan.event_id
    log.append(("update capacity", "ticket_venue", venue.where(renamed).count()))
    log.append(("update event time", "ticket_event", db["ticket_event"].where(moved).count()))
    updated = run_all({
        "ticket_venue": lambda: write_and_reload(
            spark, changes.update_where(venue, renamed, {"capacity": plan.new_capacity}),
            f"{out_dir}/2-update/ticket_venue.parquet"),
        "ticket_event": lambda: write_and_reload(
            spark, changes.update_where(db["ticket_event"], moved,
                                        {"event_time": plan.new_event_time}),
            f"{out_dir}/2-update/ticket_event.parquet"),
    })

    state = dict(db, ticket_venue=updated["ticket_venue"], ticket_event=updated["ticket_event"],
                 ticket_account=account)
    doomed = {"ticket_venue": ("venue_id", new_venue_id),
              "ticket_account": ("customer_id", new_account_id)}
    for table, (key, doomed_id) in doomed.items():
        keys = state[table].where(F.col(key) == doomed_id).select(key)
        if changes.delete_blockers(state, TICKETING_TABLES, table, keys).limit(1).count() > 0:
            raise changes.DeleteRefused(f"{table} {doomed_id} is still referenced")
    state.update(run_all({
        table: (lambda table=table, key=key, doomed_id=doomed_id: write_and_reload(
            spark, changes.delete_where(state[table], F.col(key) == doomed_id),
            f"{out_dir}/3-delete/{table}.parquet"))
        for table, (key, doomed_id) in doomed.items()}))
    log += [("delete", table, state[table].count()) for table in doomed]

    reports = _reports(state, plan.capacity_of_venue_named_like)
    written = run_all({report: (lambda report=report, df=df: write_table(
        df, f"{out_dir}/4-reports/{report}.parquet")) for report, df in reports.items()})
    log += [("report", report, spark.read.parquet(written[report]).count())
            for report in reports]
    return spark.createDataFrame(log, "step string, subject string, row_count bigint")
