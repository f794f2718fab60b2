"""Loyalty, buyer and booking reports on small line-ups with known answers."""

import re

from stagehand.operators.customers import (
    customer_directory, every_year_customers, headliner_loyalty_by_year, repeat_customers,
)
from stagehand.operators import customers
from tests.builders import rows, sets_of_gig, tables, ts


def _years(spark):
    """Two acts named Duo headline in 2021, 2022 and 2024, Solo in 2022."""
    gigs = [(1, 1, 2021), (2, 2, 2022), (3, 1, 2024), (4, 3, 2022)]
    held = {1: ["Ann", "Bo"], 2: ["Ann", "Ann", "Cy"], 3: ["Ann", "Cy"], 4: ["Bo"]}
    tickets = [(gig, who) for gig, names in held.items() for who in names]
    return tables(
        spark, act=[(1, "Duo", None, 10), (2, "Duo", None, 10), (3, "Solo", None, 10)],
        gig=[(g, 1, "T", ts(f"{y}-06-01 19:00"), "G") for g, _, y in gigs],
        act_gig=[s for g, act, y in gigs for s in sets_of_gig(g, f"{y}-06-01 19:00", (act, 0, 60))],
        ticket=[(i, g, who, None, "A", 5) for i, (g, who) in enumerate(tickets)])


def test_loyal_customers(spark):
    t = _years(spark)
    assert rows(headliner_loyalty_by_year(t)) == [("Duo", 2022, "Ann")]  # a gap year breaks the link
    assert rows(repeat_customers(t)) == [("Duo", "Ann", 4), ("Duo", "Cy", 2), ("Solo", "[None]", None)]
    assert rows(every_year_customers(t)) == [("Duo", "Ann", 4), ("Solo", "Bo", 1)]


def test_buyers_by_any_spelling(spark):
    t = tables(spark, ticket=[
        (1, 1, "Zo\u00eb Li", "Z@x", "A", 5), (2, 1, " ZOE\u0308  li\t", "z@x ", "A", 7),
        (3, 2, "Zo\u00eb Li", "Z@x", "A", 0), (4, 2, "Zo\u00eb Li", None, "A", 1), (5, 2, "Zoe Li", "z@x", "A", 2)])
    got = rows(customer_directory(t).drop("customername"), "name_key", "email_key")
    assert got == [("zoe li", "z@x", 1, 1, 1, 2), ("zo\u00eb li", None, 1, 1, 1, 1),
                   ("zo\u00eb li", "z@x", 2, 3, 2, 12)]


def test_more_tickets_make_more_tasks_for_the_buyers(spark, monkeypatch):
    monkeypatch.setattr(customers, "TICKETS_PER_TASK", 10)
    t = tables(spark, ticket=[(i, i % 5, f"Buyer {i % 4}" + " " * (i % 2), None, "A", 1) for i in range(60)])
    found = customer_directory(t)
    assert re.search(r"hashpartitioning\(customername.*, 7\), REPARTITION_BY_NUM",
                     found._jdf.queryExecution().executedPlan().toString())
    assert rows(found.select("name_key", "spellings", "tickets", "gigs", "amount_paid"), "name_key") == [
        (f"buyer {i}", 1, 15, 5, 15) for i in range(4)]


def _many_bookings(spark):
    """Venues and acts with repeated names, and every pair with its tickets at 7 each, in the reports' order."""
    acts = [(i, f"act {i * 7 % 11}", None, i * 13 % 90) for i in range(60)]
    venues = [(i, f"venue {i % 3}", i * 29 % 50, i % 12) for i in range(20)]
    t = tables(spark, act=acts, venue=venues, gig=[(1, 1, "T", ts("2024-06-01 19:00"), "G")],
               ticket=[(1, 1, "Ann", None, "A", 7)])
    pairs = [(v, vn, a, an, -(-(fee + hire) // 7), seats) for v, vn, hire, seats in venues for a, an, _, fee in acts]
    return t, sorted(pairs, key=lambda r: (r[1], -r[4], r[3], r[0], r[2]))


def _shuffled_pairs(df) -> list[str]:
    """The shuffles in the plan that deal out rows by both venue and act."""
    return [x for x in re.findall(r"Exchange \w+\(.*", df._jdf.queryExecution().executedPlan().toString())
            if "actid" in x and "venueid" in x]
