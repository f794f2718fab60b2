"""Jobs that change data save the new tables, and clashing proposals are settled in request order."""

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F

from stagehand import jobs
from stagehand.model import BASE_SCHEMAS
from stagehand.plans.proposals import create_gigs
from stagehand.session import checkpoint_root
from stagehand.sources.tables import load_tables
from tests.builders import proposals, tables, ts


def run(spark, job, path):
    """The job's result and the folder that it wrote."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("*")) if root.exists() else set()
    result = getattr(jobs, job)(spark, path)
    name = "quarantine" if job == "quarantine_bad_rows" else job
    [folder] = [p for p in set(root.glob(f"{name}-*")) - before]
    return result, lambda table: spark.read.parquet(f"{folder}/{table}")


def test_sales_are_saved(spark, sf0001):
    outcomes, saved = run(spark, "sell_tickets", sf0001)
    accepted = outcomes.where("outcome = 'accepted'")
    old, new = load_tables(spark, sf0001).ticket, saved("ticket.parquet")
    assert accepted.count() > 0
    assert new.join(old, "ticketid", "left_anti").select("ticketid").exceptAll(accepted.select("ticketid")).count() == 0
    assert new.count() == old.count() + accepted.count()


def test_new_gigs_are_saved(spark, sf0001):
    outcomes, saved = run(spark, "create_gigs", sf0001)
    accepted = outcomes.where("outcome = 'accepted'").select("gigid", "venueid")
    assert accepted.count() > 0
    assert accepted.exceptAll(saved("gig.parquet").select("gigid", "venueid")).count() == 0
    for table in ("act_gig.parquet", "gig_ticket.parquet"):
        assert accepted.join(saved(table), "gigid", "left_anti").count() == 0


def test_cancellations_are_saved(spark, sf0001):
    refunds, saved = run(spark, "cancel_gigs", sf0001)
    assert refunds.count() > 0 and "customername" in saved("customers").columns
    assert refunds.join(saved("gig.parquet").where("gigstatus = 'C'"), "gigid", "left_anti").count() == 0
    assert refunds.join(saved("ticket.parquet").where("cost > 0"), "gigid", "left_semi").count() == 0

    outcomes, saved = run(spark, "cancel_acts", sf0001)
    gone = outcomes.where("outcome = 'gig_cancelled'").select("gigid")
    assert gone.join(saved("gig.parquet").where("gigstatus = 'C'"), "gigid", "left_anti").count() == 0
    assert saved("lineups").count() > 0 and saved("customers").columns and saved("act_gig.parquet").count() > 0


def test_rows_set_aside_are_kept_whole(spark, sf0001):
    path = sf0001.replace("sf0.001", "odd")
    _, saved = run(spark, "quarantine_bad_rows", path)
    for name, table in load_tables(spark, path).items():
        both = saved(f"clean/{name}.parquet").unionByName(saved(f"set_aside/{name}").select("row.*"))
        columns = [f.name for f in BASE_SCHEMAS[name].fields]
        assert both.select(columns).exceptAll(table.select(columns)).count() == 0, name
        assert both.count() == table.count(), name


def clash(p, q):
    """Whether two proposals are too close at their venue, or one of their acts is in two places."""
    def near(a, b, pad):
        return a[0] < b[1] + pad and b[0] < a[1] + pad

    return (p["venue"] == q["venue"] and near(p["span"], q["span"], 180)) or any(
        act == other and near(at, its, 60) for act, at in p["sets"] for other, its in q["sets"])


def test_crowded_dates_are_settled_in_request_order(spark):
    """2000 proposals for one venue and date, and others that share acts, taken as if one at a time."""
    draw, start, made = random.Random(3), ts("2024-05-01 00:00"), []
    for i in range(2400):
        day, at = (0, draw.randrange(9 * 60, 21 * 60)) if i % 6 else (draw.randrange(3), draw.randrange(9 * 60, 21 * 60))
        at += day * 1440
        acts = draw.sample(range(500), 2)
        made.append({"id": i, "venue": 1 if i % 6 else draw.randrange(2, 40), "at": at, "span": (at, at + 120),
                     "sets": [(acts[0], (at, at + 50)), (acts[1], (at + 60, at + 120))]})
    t = tables(spark, act=[(a, f"a{a}", None, 1) for a in range(500)], venue=[(v, f"v{v}", 1, 10) for v in range(1, 40)])
    minutes = lambda m: start + dt.timedelta(minutes=m)
    batch = proposals(spark, [(p["id"], f"v{p['venue']}", "t", minutes(p["at"]), 5, [
        (act, 1, minutes(a), b - a) for act, (a, b) in p["sets"]]) for p in draw.sample(made, len(made))])
    accepted = []
    for p in made:
        if not any(clash(p, q) for q in accepted):
            accepted.append(p)
    got = {r.request_id: r.outcome for r in create_gigs(t, batch).outcomes.collect()}
    assert set(got.values()) == {"accepted", "clash_batch"}
    assert {i for i, o in got.items() if o == "accepted"} == {p["id"] for p in accepted}


def test_precheck_names_no_reason_for_intervals(spark, sf0001):
    reasons = jobs.cancellation_precheck(spark, sf0001).where(F.col("decision") != "rejected") \
        .select("reason").distinct().collect()
    assert {r[0] for r in reasons} <= {None, "headliner"}
