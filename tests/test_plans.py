"""Physical plans: pruned and filtered scans, no Python evaluation, no pair joins."""

import io
import re
from contextlib import redirect_stdout

import pytest

from tessera.plans import (
    derived_jobs,
    integrity_jobs,
    normalize_jobs,
    shop_reports,
    ticketing_reports,
)

LAZY_JOBS = [
    shop_reports.customer_spend, shop_reports.above_average_spenders,
    shop_reports.category_catalog, shop_reports.orders_per_customer,
    ticketing_reports.revenue_by_event_type, ticketing_reports.same_day_multi_event_customers,
    ticketing_reports.top_selling_events, ticketing_reports.average_price_by_venue,
    ticketing_reports.approx_event_buyers, ticketing_reports.ticket_availability,
    integrity_jobs.foreign_key_violations, integrity_jobs.validate_database,
    normalize_jobs.normal_form_audit, derived_jobs.rent_totals,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_pair_joins(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
        assert operator not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(shop_reports.inventory_value(spark, sf001))
    assert "ReadSchema: struct<price:decimal(10,2),stock_quantity:int>" in plan


def test_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(ticketing_reports.ticket_availability(spark, sf001))
    assert "EqualTo(event_id,1)" in plan


def test_top_k_is_not_a_full_sort(spark, sf001):
    plan = plan_of(ticketing_reports.top_selling_events(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_purchases_are_aggregated_per_tier_map_side(spark, sf001):
    plan = plan_of(ticketing_reports.revenue_by_event_type(spark, sf001))
    assert re.search(r"Keys \[1\]: \[ticket_type_id#\d+L\]\n"
                     r"Functions \[1\]: \[partial_sum\(total_price", plan)
