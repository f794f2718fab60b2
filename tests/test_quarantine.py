"""Quarantine: a row repeated many times keeps one clean copy and the rest are numbered in
chunks; keys shared by different rows and missing parents set every copy aside."""

from collections import Counter

from stagehand.plans.maintenance import quarantine_bad_rows
from tests.builders import rows, tables, ts


def test_hot_copies_and_shared_keys(spark):
    gigs = [(1, 1, "a", ts("2024-05-01 19:00"), "G")]
    tickets = ([(7, 1, "Hot", "hot@x", "A", 5)] * 50            # one row delivered 50 times
               + [(8, 1, "P", "p@x", "A", 5), (8, 1, "Q", "q@x", "A", 5)]   # shared key
               + [(9, 2, "R", "r@x", "A", 5)] * 2                # missing gig, repeated
               + [(10, 1, "S", "s@x", "A", -1)])                 # negative cost
    t = tables(spark, venue=[(1, "Hall", 1, 100)], gig=gigs, gig_ticket=[(1, "A", 5)],
               ticket=tickets)
    q = quarantine_bad_rows(t, chunk=7)
    got = Counter((r.row_key, r.copy, r.reason) for r in q.rows.where("table_name = 'ticket'").collect())
    want = Counter()
    for c in range(2, 51):
        want[("7", c, "duplicate")] += 1
    want.update([("8", 1, "duplicate"), ("8", 2, "duplicate"), ("9", 1, "missing_parent"),
                 ("9", 2, "missing_parent"), ("9", 2, "duplicate"), ("10", 1, "column")])
    assert got == want
    assert rows(q.clean.ticket.select("ticketid")) == [(7,)]
    kept_or_set_aside = q.clean.ticket.count() + q.rows.where("table_name = 'ticket'").select(
        "row_key", "copy").distinct().count()
    assert kept_or_set_aside == len(tickets)
