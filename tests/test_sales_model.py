"""The batch sale equals a plain serial model that takes requests one at a time, on random
requests full of bad values.  All names and emails are made up for the test."""

import datetime as dt
import random

from stagehand.plans.sales import sell_tickets
from tests.builders import purchases, tables, ts


def _blank_or_long(text):
    return text is None or not any(ord(ch) > 0x20 for ch in text) or len(text) > 100


def serial_sale(gigs, venues, tiers, tickets, requests):
    capacity = {v[0]: v[3] for v in venues}
    sold = {}
    for tk in tickets:
        sold[tk[1]] = sold.get(tk[1], 0) + 1
    status = {g[0]: g[4] for g in gigs}
    seats = {g[0]: max(0, capacity.get(g[1], 0) - sold.get(g[0], 0)) for g in gigs}
    price = {(t[0], t[1]): t[2] for t in tiers}
    next_id = max([10000] + [tk[0] for tk in tickets])
    out, seen = {}, set()
    for rid, gig, name, email, ptype, _ in sorted(requests, key=lambda r: r[0]):
        if rid in seen:
            continue
        seen.add(rid)
        if _blank_or_long(name) or _blank_or_long(email) or ptype is None or len(ptype) != 1:
            out[rid] = (gig, "bad_input", None, None)
        elif gig is None or gig not in status:
            out[rid] = (gig, "unknown_gig", None, None)
        elif status[gig] != "G":
            out[rid] = (gig, "cancelled_gig", None, None)
        elif (gig, ptype) not in price:
            out[rid] = (gig, "unknown_tier", None, None)
        elif seats[gig] <= 0:
            out[rid] = (gig, "sold_out", None, None)
        else:
            seats[gig] -= 1
            next_id += 1
            out[rid] = (gig, "accepted", price[(gig, ptype)], next_id)
    return out


def _random_case(seed):
    rnd = random.Random(seed)
    venues = [(1, "Hall", 10, 3), (2, "Club", 10, 0), (3, "Barn", 10, 6)]
    gigs = [(g, rnd.choice([1, 2, 3, 9]), f"Gig {g}", ts("2024-05-01 19:00"),
             rnd.choice(["G", "G", "G", "C", "g"])) for g in range(1, 7)]
    tiers = [(g, p, rnd.randrange(0, 50)) for g in range(1, 7) for p in "ACS" if rnd.random() < 0.5]
    tickets = [(20000 + i, rnd.randrange(1, 7), "Old", "old@x", "A", 10) for i in range(5)]
    names = ["Ann", "bo", " ", "\t", "", None, "x" * 101, "Zoë"]
    types = ["A", "C", "S", "a", "AA", "", None, "V"]
    at = ts("2024-04-01 10:00")
    reqs = []
    for i in rnd.sample(range(1, 500), 60):
        reqs.append((i, rnd.choice([1, 2, 3, 4, 5, 6, 6, 6, 99, -1, None]), rnd.choice(names),
                     rnd.choice(["a@x", "b@x", " ", None]), rnd.choice(types),
                     at + dt.timedelta(minutes=rnd.randrange(100))))
    reqs += [reqs[k] for k in rnd.sample(range(len(reqs)), 8)]   # delivered twice
    return venues, gigs, tiers, tickets, reqs


def test_sale_equals_serial_model(spark):
    for seed in (11, 12, 13):
        venues, gigs, tiers, tickets, reqs = _random_case(seed)
        t = tables(spark, venue=venues, gig=gigs, gig_ticket=tiers, ticket=tickets)
        got = {r.request_id: (r.gigid, r.outcome, r.cost, r.ticketid)
               for r in sell_tickets(t, purchases(spark, reqs)).outcomes.collect()}
        assert got == serial_sale(gigs, venues, tiers, tickets, reqs), seed


def test_requests_delivered_again_count_once(spark):
    """Repeated and missing ids; the requests are made up for the test."""
    at = ts("2024-05-01 19:00")
    t = tables(spark, venue=[(1, "v", 1, 9)], gig=[(7, 1, "t", at, "G")], gig_ticket=[(7, "A", 5)])
    asked = [(i, 7, f"name {i}", "e", "A", at) for i in (1, 2, 3, 2, 3, 3)] + [(None, 7, "", "e", "A", at)] * 2
    got = sell_tickets(t, purchases(spark, asked)).outcomes.select("request_id", "outcome", "ticketid").collect()
    assert sorted(map(tuple, got), key=str) == [
        (1, "accepted", 10001), (2, "accepted", 10002), (3, "accepted", 10003), (None, "bad_input", None)]
