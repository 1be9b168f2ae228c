import pytest

from tessera.plans import change_jobs as jobs

from small_tables import TICKETING, write_tables
from table_checks import assert_same_rows, duck_rows, odd_dir

CASES = {
    "venue_capacity_update": (jobs.venue_capacity_update, jobs.VENUE_CAPACITY_UPDATE_SQL),
    "event_time_update": (jobs.event_time_update, jobs.EVENT_TIME_UPDATE_SQL),
    "delete_venue_by_name": (jobs.delete_venue_by_name, jobs.DELETE_VENUE_BY_NAME_SQL),
    "delete_blockers": (jobs.delete_blockers, jobs.DELETE_BLOCKERS_SQL),
    "customer_delete_cascade": (jobs.customer_delete_cascade, jobs.CUSTOMER_DELETE_CASCADE_SQL),
    "order_defaults": (jobs.order_defaults, jobs.ORDER_DEFAULTS_SQL),
    "purchase_dedup": (jobs.purchase_dedup, jobs.PURCHASE_DEDUP_SQL),
    "assign_purchase_ids": (jobs.assign_purchase_ids, jobs.ASSIGN_PURCHASE_IDS_SQL),
    "refresh_order_totals": (jobs.refresh_order_totals, jobs.REFRESH_ORDER_TOTALS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_change_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001).collect(), duck_rows(sql, sf001))


@pytest.mark.parametrize("name", sorted(CASES))
def test_change_matches_sql_on_odd_rows(spark, name):
    folder = odd_dir()
    if folder is None:
        pytest.skip("no odd-row tables")
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder).collect(), duck_rows(sql, folder))


def test_venue_delete_reports_its_outcome(spark, sf001):
    from tessera.session import new_run_dir
    out = new_run_dir(spark, "venue-delete")
    jobs.delete_venue_by_name(spark, sf001, out)
    outcome = spark.read.parquet(f"{out}/outcome.parquet").collect()
    assert len(outcome) == 1
    row = outcome[0]
    blocking = spark.read.parquet(f"{out}/blocking_events.parquet").count()
    assert row.blocking_events == blocking and row.refused == (blocking > 0)
    assert row.doomed_venues >= 1


@pytest.mark.parametrize(("venues", "left"), [
    ([(7, "Shed", "North", 9), (8, "Shed", "South", 9)], [1, 2]),  # no event is held at a Shed: both go
    ([(7, "Barn", "North", 9)], [1, 2, 7]),  # event 1 is held at another Barn: none goes
])
def test_venues_go_unless_an_event_needs_one_of_them(spark, tmp_path, venues, left):
    folder = write_tables(spark, str(tmp_path), {**TICKETING, "ticket_venue": TICKETING["ticket_venue"] + venues})
    assert sorted(r.venue_id for r in jobs.delete_venue_by_name(spark, folder).collect()) == left
