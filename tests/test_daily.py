"""The daily run equals its three steps chained by hand, and publishes a complete data set."""

import tempfile

from pyspark.sql import functions as F

from stagehand.operators.full_audit import audit_all
from stagehand.plans.cancellations import cancel_acts
from stagehand.plans.daily import daily_change_run
from stagehand.plans.proposals import create_gigs
from stagehand.plans.sales import sell_tickets
from stagehand.sources.tables import load_requests, load_tables
from tests.conftest import data_root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_run_equals_chained_steps(spark):
    path = str(data_root() / "sf0.001")
    t, r = load_tables(spark, path), load_requests(spark, path)
    work = tempfile.mkdtemp(prefix="daily-")
    run = daily_change_run(t, r, f"{work}/steps", f"{work}/published")

    created = create_gigs(t, r.gig_proposal)
    cancelled = cancel_acts(created.tables, r.cancel_request)
    sold = sell_tickets(cancelled.tables, r.purchase_request)
    want = (created.outcomes.select(F.lit("proposal").alias("kind"), "request_id", "outcome")
            .unionByName(cancelled.outcomes.select(F.lit("cancellation").alias("kind"),
                                                   "request_id", "outcome"))
            .unionByName(sold.outcomes.select(F.lit("purchase").alias("kind"), "request_id",
                                              "outcome")))
    assert _same(run.outcomes, want)
    published = load_tables(spark, f"{work}/published")
    for name, df in sold.tables.items():
        assert _same(getattr(published, name), df), name
    assert _same(run.audit, audit_all(published)) and run.audit.count() > 0
