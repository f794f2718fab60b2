"""Reports on a small, made-up season whose answers are worked out by hand."""

import pytest

from stagehand.operators import capacity, customers, lineups
from stagehand.plans.cancellations import cancellation_precheck
from stagehand.plans.ids import assign_gig_ids
from tests.builders import cancellations, proposals, rows, sets_of_gig, tables, ts


@pytest.fixture(scope="module")
def season(spark):
    """Gig 1 runs from 19:00 to 21:40, gig 2 is cancelled, gigs 3 and 4 have no sets."""
    return tables(
        spark, act=[(1, "Ann", "jazz", 300), (2, "Bo", None, 200)],
        venue=[(1, "Hall", 1000, 3), (2, "Club", 100, 2)],
        gig=[(1, 1, "a", ts("2024-05-01 19:00"), "G"), (2, 1, "b", ts("2024-05-03 20:00"), "C"),
             (3, 2, "c", ts("2025-01-01 18:00"), "G"), (4, 1, "d", ts("2024-05-02 00:40"), "G")],
        act_gig=[*sets_of_gig(1, "2024-05-01 19:00", (1, 0, 60), fee=300), *sets_of_gig(1, "2024-05-01 19:00", (2, 70, 30), fee=200),
                 *sets_of_gig(1, "2024-05-01 19:00", (2, 120, 40), fee=250), *sets_of_gig(2, "2024-05-03 20:00", (1, 0, 60), fee=300)],
        gig_ticket=[(1, "A", 40), (1, "C", 25), (2, "A", 50), (3, "A", 0)],
        ticket=[(1, 1, "x", "x@e", "A", 40), (2, 1, "y", "y@e", "C", 25), (3, 2, "x", "x@e", "A", 0), (4, 2, "z", "z@e", "A", 50),
                (5, 3, "x", "x@e", "A", 0), (6, 3, "y", "y@e", "A", 1)])


def test_times(season):
    start, end = ts("2024-05-01 19:00"), ts("2024-05-01 21:40")
    late, new_year = ts("2024-05-02 00:40"), ts("2025-01-01 18:00")
    assert rows(lineups.gig_spans(season), "gigid") == [
        (1, 1, "G", start, end), (2, 1, "C", ts("2024-05-03 20:00"), ts("2024-05-03 21:00")),
        (3, 2, "G", new_year, new_year), (4, 1, "G", late, late)]
    assert rows(lineups.act_schedule(season), "actid", "ontime") == [
        (1, 1, start, ts("2024-05-01 20:00"), None), (2, 1, ts("2024-05-01 20:10"), ts("2024-05-01 20:40"), None),
        (2, 1, ts("2024-05-01 21:00"), end, 20)]
    assert rows(lineups.venue_schedule(season), "venueid", "starttime") == [
        (1, 1, start, end, None), (1, 4, late, late, 180), (2, 3, new_year, new_year, None)]


def test_sales_and_seats(season):
    assert rows(customers.headline_sales_by_year(season)) == [("Bo", "2024", 2), ("Bo", "Total", 2)]
    assert rows(capacity.seats_remaining(season), "gigid") == [(1, 3, 2, 1), (3, 2, 2, 0), (4, 3, 0, 3)]
    assert rows(capacity.sold_out_gigs(season)) == [(3, 2, 2, 0)]


def test_customers_of_cancelled_gigs(season):
    assert rows(customers.affected_customers(season)) == [(2, "x", "x@e"), (2, "z", "z@e")]
    assert rows(customers.refund_amounts(season), "customername") == [(2, "x", "x@e", 1, 0), (2, "z", "z@e", 1, 50)]


def test_precheck_of_cancellations(spark, season):
    """Without Ann's hour, Bo would begin ten minutes after the start, which is just long enough."""
    requests = cancellations(spark, [(1, 1, "Ann"), (2, 1, "Bo"), (3, 1, "Cy"), (4, 2, "Ann"), (5, 9, "Ann"), (6, 1, " "), (7, 3, "Bo")])
    assert rows(cancellation_precheck(season, requests), "request_id") == [
        (1, "drop_act", None, 60, 10), (2, "cancel_gig", "headliner", 70, None), (3, "rejected", "unknown_act", None, None),
        (4, "rejected", "cancelled_gig", None, None), (5, "rejected", "unknown_gig", None, None),
        (6, "rejected", "bad_input", None, None), (7, "rejected", "not_on_bill", None, None)]


def test_new_ids_follow_the_largest(spark, season):
    asked = proposals(spark, [(n, "Hall", "t", ts("2024-05-01 19:00"), 5, []) for n in (9, 5, 5)])
    assert rows(assign_gig_ids(season.gig, asked), "request_id") == [(5, 10001), (9, 10002)]
    later = tables(spark, gig=[(10007, 1, "a", ts("2024-05-01 19:00"), "G")])
    assert rows(assign_gig_ids(later.gig, asked), "request_id") == [(5, 10008), (9, 10009)]
