"""Physical plans: no Python UDFs, nested-loop joins only where a side is one row or the
product is the result, and scans that read only the columns a job uses."""

import re

import pytest

from stagehand import jobs
from stagehand.plans.cancellations import cancel_acts
from stagehand.plans.sales import gig_seats, tier_prices, with_early_outcome
from stagehand.session import stored
from tests.builders import cancellations, sets_of_gig, tables, ts
from tests.conftest import data_root

PURE_JOBS = [
    "gig_lineup", "gig_spans", "headline_acts", "act_schedule", "venue_schedule", "gig_costs",
    "gig_revenue", "tickets_to_break_even", "gig_profit_and_loss", "average_ticket_price",
    "booking_break_even", "feasible_bookings", "headline_sales_by_year", "repeat_customers",
    "every_year_customers", "affected_customers", "refund_amounts", "seats_remaining",
    "sold_out_gigs", "audit_all", "dedupe_purchase_requests", "assign_ids", "sell_tickets",
    "cancellation_precheck", "reschedule_lineup", "cancel_gigs", "screen_gig_proposals",
]
# The venue x act product is what booking_break_even reports.
PRODUCT_IS_RESULT = {"booking_break_even"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_shape(spark, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
    if name not in PRODUCT_IS_RESULT:
        # Every nested-loop join has a build side of one aggregated row.
        for m in re.finditer(r"BroadcastNestedLoopJoin BuildRight, (\w+)", plan):
            assert m.group(1) in ("Cross", "Inner"), plan


def test_scan_reads_only_used_columns(spark):
    plan = _plan(jobs.gig_revenue(spark, str(data_root() / "sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    ticket = [s for s in schemas if "cost" in s]
    assert ticket and all(s == "gigid:bigint,cost:bigint" for s in ticket), schemas


def test_a_very_popular_gig_is_split_over_tasks(spark):
    """One gig draws half of all requests."""
    gigs = range(1, 400)
    t = tables(spark, venue=[(1, "v", 1, 10)], gig=[(g, 1, "t", ts("2024-05-01 19:00"), "G") for g in gigs],
               gig_ticket=[(g, k, 5) for g in gigs for k in "AC"], ticket=[(g, g, "c", "e", "A", 5) for g in gigs])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        requests = spark.range(200_000).repartition(16).selectExpr(
            "id request_id", "if(id % 2 = 0, 7, id % 399 + 1) gigid", "sha2(string(id), 256) customername", "'e' customeremail",
            "if(id % 10 = 1, 'C', 'A') pricetype", "timestamp_ntz'2024-01-01 00:00:00' requested_at")
        judged = with_early_outcome(requests, stored(gig_seats(t), "seats"), stored(tier_prices(t.gig_ticket), "tiers"))
        assert judged.where("_early is null").toPandas().gigid.value_counts()[7] > 100_000
        judged.collect()
        assert _plan(judged).count("SortMergeJoin(skew=true)") >= 2
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_tickets_are_not_shuffled_to_cancel_a_few_gigs(spark):
    t = tables(spark, act=[(1, "a", None, 5)], venue=[(1, "v", 1, 10)], gig=[(7, 1, "t", ts("2024-05-01 19:00"), "G")],
               act_gig=sets_of_gig(7, "2024-05-01 19:00", (1, 0, 60)), ticket=[(1, 7, "c", "e", "A", 5), (2, 8, "c", "e", "A", 5)])
    ticket = cancel_acts(t, cancellations(spark, [(1, 7, "a")])).tables.ticket
    plan = _plan(ticket)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.ticketid: r.cost for r in ticket.collect()} == {1: 0, 2: 5}
