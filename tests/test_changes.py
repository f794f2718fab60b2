"""Change jobs: batch results equal one-request-at-a-time results, and hand-worked scenarios."""

import tempfile

from pyspark.sql import functions as F

from stagehand.plans.cancellations import cancel_acts, reschedule
from stagehand.plans.maintenance import (
    cascade_delete, delete_with_dependants, venues_without_capacity,
)
from stagehand.plans.proposals import create_gigs
from stagehand.plans.sales import sell_tickets
from stagehand.sources.tables import load_requests, load_tables, write_tables
from tests.builders import cancellations, proposals, purchases, rows, sets_of_gig, tables, ts
from tests.conftest import data_root


def _settle(spark, t):
    """Write tables to a fresh folder and read them back, cutting the lineage."""
    out = tempfile.mkdtemp(prefix="step-") + "/t"
    write_tables(t, out)
    return load_tables(spark, out)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cancel_acts_equals_serial(spark):
    path = str(data_root() / "sf0.001")
    t = load_tables(spark, path)
    reqs = load_requests(spark, path).cancel_request
    batch = cancel_acts(t, reqs)
    want = {r.request_id: (r.outcome, r.reason) for r in batch.outcomes.collect()}
    cur = t
    for rid in sorted(want):
        one = cancel_acts(cur, reqs.where(F.col("request_id") == rid))
        (r,) = one.outcomes.collect()
        assert (r.outcome, r.reason) == want[rid], rid
        cur = _settle(spark, one.tables)
    assert _same(batch.tables.gig, cur.gig)
    assert _same(batch.tables.act_gig.distinct(), cur.act_gig.distinct())
    assert _same(batch.tables.ticket, cur.ticket)


def test_create_gigs_equals_serial(spark):
    path = str(data_root() / "sf0.001")
    t = load_tables(spark, path)
    props = load_requests(spark, path).gig_proposal
    batch = create_gigs(t, props)
    want = {r.request_id: (r.outcome, r.gigid) for r in batch.outcomes.collect()}
    cur = t
    for rid in sorted(want):
        one = create_gigs(cur, props.where(F.col("request_id") == rid))
        (r,) = one.outcomes.collect()
        # Serially, an earlier accepted proposal is already stored.
        outcome = "clash_batch" if r.outcome == "clash_stored" and want[rid][0] == "clash_batch" \
            else r.outcome
        assert (outcome, r.gigid) == want[rid], rid
        cur = _settle(spark, one.tables)
    assert _same(batch.tables.gig, cur.gig)
    assert _same(batch.tables.act_gig, cur.act_gig)


ACTS = [(1, "Opener", "folk", 100), (2, "Middle", "folk", 200), (3, "Closer", "folk", 300),
        (4, "Fourth", "folk", 50), (5, "Fifth", "folk", 50), (6, "Middle", "folk", 1)]
VENUES = [(1, "Hall", 100, 100), (2, "Club", 100, 100)]


def test_cancel_acts_scenarios(spark):
    gigs = [(1, 1, "a", ts("2024-05-01 19:00"), "G"), (2, 1, "b", ts("2024-05-02 19:00"), "G"),
            (3, 2, "c", ts("2024-05-03 19:00"), "G"), (4, 2, "d", ts("2024-05-04 19:00"), "C")]
    sets = (sets_of_gig(1, "2024-05-01 19:00", (1, 0, 30), (2, 40, 30), (3, 80, 40))
            + sets_of_gig(2, "2024-05-02 19:00", (1, 0, 30), (3, 40, 60))
            + sets_of_gig(3, "2024-05-03 19:00", (4, 0, 30), (5, 40, 30), (2, 80, 40))
            + sets_of_gig(4, "2024-05-04 19:00", (1, 0, 90)))
    tickets = [(1, 2, "Pat", "pat@x", "A", 40), (2, 2, "Sam", "sam@x", "A", 40)]
    t = tables(spark, ACTS, VENUES, gigs, sets, [(2, "A", 40)], tickets)
    reqs = cancellations(spark, [
        (1, 1, "Middle"),       # act 2 (lowest id of that name): dropped, closer moves up 30
        (2, 2, "Closer"),       # headliner: gig cancelled
        (3, 3, "Fourth"),       # opener: the next set no longer starts the gig
        (4, 1, "Fifth"),        # not on that bill
        (5, 1, "Nobody"),       # no such act
        (6, 1, " \t"),          # blank
        (7, 99, "Opener"),      # no such gig
        (8, 4, "Opener"),       # gig already cancelled
        (9, 2, "Opener"),       # gig cancelled by request 2
    ])
    res = cancel_acts(t, reqs)
    got = rows(res.outcomes.select("request_id", "outcome", "reason"), "request_id")
    assert got == [(1, "act_dropped", None), (2, "gig_cancelled", None),
                   (3, "gig_cancelled", None), (4, "rejected", "not_on_bill"),
                   (5, "rejected", "unknown_act"), (6, "rejected", "bad_input"),
                   (7, "rejected", "unknown_gig"), (8, "rejected", "cancelled_gig"),
                   (9, "rejected", "cancelled_gig")]
    lineup = rows(res.tables.act_gig.where("gigid = 1").select("actid", "ontime"), "ontime")
    assert lineup == [(1, ts("2024-05-01 19:00")), (3, ts("2024-05-01 19:50"))]
    status = dict(rows(res.tables.gig.select("gigid", "gigstatus")))
    assert status == {1: "G", 2: "C", 3: "C", 4: "C"}
    assert rows(res.tables.ticket.select("ticketid", "cost"), "ticketid") == [(1, 0), (2, 0)]
    assert rows(res.customers.select("customername"), "customername") == [("Pat",), ("Sam",)]


def test_reschedule_moves_back_to_back_successor(spark):
    sets = sets_of_gig(1, "2024-05-01 19:00", (1, 0, 30), (2, 30, 30), (3, 70, 30), (1, 110, 20))
    t = tables(spark, ACTS, VENUES, [(1, 1, "a", ts("2024-05-01 19:00"), "G")], sets)
    removals = spark.createDataFrame([(1, 1)], "gigid bigint, actid bigint")
    got = rows(reschedule(t.act_gig, removals).select("actid", "ontime"), "ontime")
    assert got == [(2, ts("2024-05-01 19:00")), (3, ts("2024-05-01 19:40"))]


def _proposal(rid, start, act, venue="Hall", minutes=60, price=30):
    s = ts(start)
    return (rid, venue, f"Show {rid}", s, price, [(act, 100, s, minutes)])


def test_create_gigs_chain_of_clashes(spark):
    t = tables(spark, ACTS, VENUES, [(7, 1, "old", ts("2024-06-01 12:00"), "G")],
               sets_of_gig(7, "2024-06-01 12:00", (5, 0, 60)))
    props = proposals(spark, [
        _proposal(1, "2024-05-01 12:00", 1),
        _proposal(2, "2024-05-01 15:30", 2),    # 150 minutes after 1 ends: clashes with 1
        _proposal(3, "2024-05-01 19:00", 3),    # clashes with 2 only
        _proposal(4, "2024-06-01 14:00", 4),    # 60 minutes after the stored gig 7
        _proposal(5, "2024-05-02 12:00", 9),    # unknown act
        _proposal(6, "2024-05-03 12:00", 1, venue="hall"),  # names match exactly
        _proposal(7, "2024-05-04 12:00", 1, price=-1),
    ])
    res = create_gigs(t, props)
    got = rows(res.outcomes.select("request_id", "outcome", "gigid"), "request_id")
    assert got == [(1, "accepted", 10001), (2, "clash_batch", None), (3, "accepted", 10002),
                   (4, "clash_stored", None), (5, "unknown_act", None),
                   (6, "unknown_venue", None), (7, "bad_input", None)]
    assert rows(res.tables.gig_ticket.where("gigid > 10000"), "gigid") == [
        (10001, "A", 30), (10002, "A", 30)]
    assert res.tables.act_gig.where("gigid > 10000").count() == 2


def test_sell_tickets_order_and_ids(spark):
    t = tables(spark, ACTS, [(1, "Hall", 100, 2)], [(1, 1, "a", ts("2024-05-01 19:00"), "G")],
               gig_ticket=[(1, "A", 40), (1, "C", 20)], ticket=[(12000, 1, "Old", "o@x", "A", 40)])
    at = ts("2024-04-01 10:00")
    reqs = purchases(spark, [(5, 1, "Bad", "", "A", at), (6, 1, "Kim", "k@x", "C", at),
                             (7, 1, "Lee", "l@x", "A", at), (6, 1, "Kim", "k@x", "C", at)])
    res = sell_tickets(t, reqs)
    got = rows(res.outcomes, "request_id")
    assert got == [(5, 1, "bad_input", None, None), (6, 1, "accepted", 20, 12001),
                   (7, 1, "sold_out", None, None)]
    assert res.tables.ticket.count() == 2


def test_cascade_delete(spark):
    venues = [(1, "Hall", 100, 0), (2, "Club", 100, 10)]
    gigs = [(1, 1, "a", ts("2024-05-01 19:00"), "G"), (2, 2, "b", ts("2024-05-02 19:00"), "G")]
    sets = (sets_of_gig(1, "2024-05-01 19:00", (1, 0, 60), (1, 0, 60))
            + sets_of_gig(2, "2024-05-02 19:00", (2, 0, 60)))
    t = tables(spark, ACTS, venues, gigs, sets, [(1, "A", 5), (2, "A", 5)],
               [(1, 1, "x", "x@x", "A", 5), (2, 2, "y", "y@x", "A", 5)])
    res = cascade_delete(t, venues_without_capacity(t))
    assert dict(rows(res.counts)) == {"venue": 1, "gig": 1, "act_gig": 2, "gig_ticket": 1,
                                      "ticket": 1}
    assert rows(res.tables.act_gig.select("gigid")) == [(2,)]
    assert rows(res.tables.ticket.select("ticketid")) == [(2,)]


def test_delete_act_and_tier_cascade(spark):
    gigs = [(1, 1, "a", ts("2024-05-01 19:00"), "G")]
    sets = sets_of_gig(1, "2024-05-01 19:00", (1, 0, 30), (2, 40, 30))
    t = tables(spark, ACTS, VENUES, gigs, sets, [(1, "A", 5), (1, "C", 2)],
               [(1, 1, "x", "x@x", "A", 5), (2, 1, "y", "y@x", "C", 2), (3, 1, "z", "z@x", "C", 2)])
    by_act = delete_with_dependants(t, "act", spark.createDataFrame([(2,)], "actid bigint"))
    assert dict(rows(by_act.counts)) == {"act": 1, "act_gig": 1}
    assert rows(by_act.tables.act_gig.select("actid")) == [(1,)]
    tier = spark.createDataFrame([(1, "C")], "gigid bigint, pricetype string")
    by_tier = delete_with_dependants(t, "gig_ticket", tier)
    assert dict(rows(by_tier.counts)) == {"gig_ticket": 1, "ticket": 2}
    by_gig = delete_with_dependants(t, "gig", spark.createDataFrame([(1,)], "gigid bigint"))
    assert dict(rows(by_gig.counts)) == {"gig": 1, "act_gig": 2, "gig_ticket": 2, "ticket": 3}
