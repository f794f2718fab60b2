"""Both sides of every rule threshold, on small hand-built line-ups."""

from stagehand.operators import audits
from stagehand.operators.lineups import gig_lineup, headline_acts
from tests.builders import rows, sets_of_gig, tables, ts

ACTS = [(1, "One", "rock", 100), (2, "Two", "Rock", 100), (3, "Three", None, 100),
        (4, "Four", "pop", 100), (5, "Five", "jazz", 100)]
VENUES = [(1, "Hall", 100, 2), (2, "Club", 100, 50)]


def _gig(gigid, start, venue=1, status="G"):
    return (gigid, venue, f"Gig {gigid}", ts(start), status)


def test_set_length(spark):
    sets = sets_of_gig(1, "2024-05-01 19:00", (1, 0, 15), (2, 25, 90), (3, 200, 14), (4, 300, 91))
    t = tables(spark, ACTS, VENUES, [_gig(1, "2024-05-01 19:00")], sets)
    assert sorted(r.duration for r in audits.audit_set_length(t).collect()) == [14, 91]


def test_start_window(spark):
    gigs = [_gig(1, "2024-05-01 09:00"), _gig(2, "2024-05-01 23:59"), _gig(3, "2024-05-02 08:59"),
            _gig(4, "2024-05-03 00:00")]
    t = tables(spark, ACTS, VENUES, gigs)
    assert sorted(r.gigid for r in audits.audit_start_window(t).collect()) == [3, 4]


def test_first_set(spark):
    sets = (sets_of_gig(1, "2024-05-01 19:00", (1, 0, 60))
            + sets_of_gig(2, "2024-05-02 19:00", (1, -1, 60))
            + sets_of_gig(3, "2024-05-03 19:00", (1, 1, 60)))
    gigs = [_gig(g, f"2024-05-0{g} 19:00") for g in (1, 2, 3, 4)]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    assert sorted(r.gigid for r in audits.audit_first_set(t).collect()) == [2, 3]


def test_set_overlap(spark):
    sets = (sets_of_gig(1, "2024-05-01 19:00", (1, 0, 30), (2, 30, 30))        # touching: fine
            + sets_of_gig(2, "2024-05-02 19:00", (1, 0, 30), (2, 29, 30))      # one minute
            + sets_of_gig(3, "2024-05-03 19:00", (1, 0, 30), (2, 0, 30))       # identical times
            + sets_of_gig(4, "2024-05-04 19:00", (1, 0, 90), (2, 10, 20), (3, 40, 20)))  # covers two
    gigs = [_gig(g, f"2024-05-0{g} 19:00") for g in (1, 2, 3, 4)]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    got = rows(audits.audit_set_overlap(t).select("gigid", "actid_a", "actid_b"), "gigid", "actid_b")
    assert got == [(2, 1, 2), (3, 1, 2), (4, 1, 2), (4, 1, 3)]


def test_intervals(spark):
    def gig(g, gap):
        return sets_of_gig(g, f"2024-05-{g:02d} 19:00", (1, 0, 30), (2, 30 + gap, 30))
    gaps = {1: 0, 2: 10, 3: 30, 4: 1, 5: 9, 6: 31}
    sets = [s for g, gap in gaps.items() for s in gig(g, gap)]
    gigs = [_gig(g, f"2024-05-{g:02d} 19:00") for g in gaps]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    got = rows(audits.audit_intervals(t).select("gigid", "gap_minutes"), "gigid")
    assert got == [(4, 1), (5, 9), (6, 31)]


def test_interval_after_covering_set(spark):
    # The gap after set 2 is measured from the end of set 1, which covers it.
    sets = sets_of_gig(1, "2024-05-01 19:00", (1, 0, 90), (2, 10, 20), (3, 100, 20))
    t = tables(spark, ACTS, VENUES, [_gig(1, "2024-05-01 19:00")], sets)
    got = rows(audits.audit_intervals(t).select("actid", "gap_minutes"), "actid")
    assert got == []


def test_same_act_break(spark):
    sets = (sets_of_gig(1, "2024-05-01 19:00", (1, 0, 30), (1, 40, 30))
            + sets_of_gig(2, "2024-05-02 19:00", (1, 0, 30), (1, 30, 30)))
    gigs = [_gig(1, "2024-05-01 19:00"), _gig(2, "2024-05-02 19:00")]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    assert rows(audits.audit_same_act_break(t).select("gigid")) == [(2,)]


def test_act_travel_and_double_booking(spark):
    # Act 1: gig 1 ends 20:00; gig 2 starts 21:00 (60, fine); gig 3 starts 20:59 (59);
    # gig 4 starts 20:00 (0); gig 5 overlaps gig 1 but is cancelled; gig 6 crosses midnight.
    gigs = [_gig(1, "2024-05-01 19:00"), _gig(2, "2024-05-01 21:00", 2),
            _gig(3, "2024-06-01 19:00"), _gig(4, "2024-07-01 19:00"),
            _gig(5, "2024-05-01 19:30", 2, "C"), _gig(6, "2024-08-01 23:30")]
    sets = (sets_of_gig(1, "2024-05-01 19:00", (1, 0, 60))
            + sets_of_gig(2, "2024-05-01 21:00", (1, 0, 60))
            + sets_of_gig(3, "2024-06-01 19:00", (2, 0, 60))
            + [(2, 30, 100, ts("2024-06-01 20:59"), 30)]
            + sets_of_gig(4, "2024-07-01 19:00", (3, 0, 60))
            + [(3, 40, 100, ts("2024-07-01 20:00"), 30)]
            + sets_of_gig(5, "2024-05-01 19:30", (1, 0, 60))
            + sets_of_gig(6, "2024-08-01 23:30", (4, 0, 40))
            + [(4, 60, 100, ts("2024-08-02 00:30"), 30)])
    gigs += [(30, 2, "x", ts("2024-06-01 20:59"), "G"), (40, 2, "y", ts("2024-07-01 20:00"), "G"),
             (60, 2, "z", ts("2024-08-02 00:30"), "G")]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    travel = rows(audits.audit_act_travel(t).select("actid", "gigid_a", "gigid_b", "gap_minutes"),
                  "actid")
    assert travel == [(2, 3, 30, 59), (3, 4, 40, 0), (4, 6, 60, 20)]
    assert audits.audit_act_double_booking(t).count() == 0


def test_double_booking_nested(spark):
    # One long set in gig 1 covers two short sets of the same act in gigs 2 and 3.
    gigs = [_gig(1, "2024-05-01 19:00"), _gig(2, "2024-05-01 19:10", 2),
            _gig(3, "2024-05-01 20:00", 2)]
    sets = [(1, 1, 100, ts("2024-05-01 19:00"), 90), (1, 2, 100, ts("2024-05-01 19:10"), 20),
            (1, 3, 100, ts("2024-05-01 20:00"), 20)]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    got = rows(audits.audit_act_double_booking(t).select("gigid_a", "gigid_b"), "gigid_b")
    assert got == [(1, 2), (1, 3)]


def test_venue_turnaround(spark):
    gigs = [_gig(1, "2024-05-01 12:00"), _gig(2, "2024-05-01 16:00"),     # 180 after 13:00: fine
            _gig(3, "2024-05-02 12:00"), _gig(4, "2024-05-02 15:59"),     # 179
            _gig(5, "2024-05-03 12:00"), _gig(6, "2024-05-03 12:30", status="C")]
    sets = [(1, g, 100, ts(f"2024-05-0{(g + 1) // 2} {'12:00' if g % 2 else '16:00'}"), 60)
            for g in (1, 2)]
    sets += [(1, 3, 100, ts("2024-05-02 12:00"), 60), (1, 4, 100, ts("2024-05-02 15:59"), 60),
             (1, 5, 100, ts("2024-05-03 12:00"), 60), (2, 6, 100, ts("2024-05-03 12:30"), 60)]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    got = rows(audits.audit_venue_turnaround(t).select("gigid_a", "gigid_b", "gap_minutes"))
    assert got == [(3, 4, 179)]


def test_min_length(spark):
    sets = (sets_of_gig(1, "2024-05-01 19:00", (1, 0, 60))
            + sets_of_gig(2, "2024-05-02 19:00", (1, 0, 59)))
    gigs = [_gig(1, "2024-05-01 19:00"), _gig(2, "2024-05-02 19:00"), _gig(3, "2024-05-03 19:00")]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    assert rows(audits.audit_min_length(t).select("gigid", "minutes")) == [(2, 59)]


def test_curfew(spark):
    gigs = [_gig(1, "2024-05-01 21:00"), _gig(2, "2024-05-02 23:00"), _gig(3, "2024-05-03 23:00"),
            _gig(4, "2024-05-04 21:00"), _gig(5, "2024-05-05 22:40"), _gig(6, "2024-05-31 23:00")]
    sets = (sets_of_gig(1, "2024-05-01 21:00", (1, 0, 90), (5, 100, 20))   # rock to 23:00
            + sets_of_gig(2, "2024-05-02 23:00", (2, 0, 90), (3, 100, 20))  # Rock, NULL to 01:00
            + sets_of_gig(3, "2024-05-03 23:00", (3, 0, 90), (5, 100, 21))  # jazz to 01:01
            + sets_of_gig(4, "2024-05-04 21:00", (4, 0, 90), (5, 100, 21))  # pop to 23:01
            + sets_of_gig(5, "2024-05-05 22:40", (1, 0, 90))                 # rock to 00:10
            + sets_of_gig(6, "2024-05-31 23:00", (5, 0, 90), (5, 100, 21)))  # to 01:01, month end
    t = tables(spark, ACTS, VENUES, gigs, sets)
    assert sorted(r.gigid for r in audits.audit_curfew(t).collect()) == [3, 4, 5, 6]


def test_single_fee(spark):
    sets = [(1, 1, 100, ts("2024-05-01 19:00"), 30), (1, 1, 120, ts("2024-05-01 19:40"), 30),
            (2, 1, 50, ts("2024-05-01 20:20"), 30), (2, 1, 50, ts("2024-05-01 21:00"), 30)]
    t = tables(spark, ACTS, VENUES, [_gig(1, "2024-05-01 19:00")], sets)
    assert rows(audits.audit_single_fee(t)) == [(1, 1, 100, 120)]


def test_ticket_cost_and_capacity(spark):
    gigs = [_gig(1, "2024-05-01 19:00"), _gig(2, "2024-05-02 19:00", 2, "C"),
            _gig(3, "2024-05-03 19:00")]
    tiers = [(1, "A", 40), (2, "A", 40), (3, "A", 40)]
    tickets = [(1, 1, "p", "p@x", "A", 40), (2, 1, "q", "q@x", "A", 0),
               (3, 2, "r", "r@x", "A", 0), (4, 2, "s", "s@x", "A", 40), (5, 2, "t", "t@x", "A", 7),
               (6, 3, "u", "u@x", "C", 40), (7, 3, "v", "v@x", "A", 40), (8, 3, "w", "w@x", "A", 40)]
    t = tables(spark, ACTS, VENUES, gigs, gig_ticket=tiers, ticket=tickets)
    got = rows(audits.audit_ticket_cost(t).select("ticketid", "problem"), "ticketid")
    assert got == [(2, "wrong_cost"), (5, "wrong_cost"), (6, "no_tier")]
    # Venue 1 holds 2: gig 1 has exactly two tickets, gig 3 has three.
    assert rows(audits.audit_capacity(t)) == [(3, 3, 2)]


def test_lineup_order_across_midnight_and_tied_headliners(spark):
    sets = [(1, 1, 100, ts("2024-05-02 00:10"), 30), (2, 1, 100, ts("2024-05-01 23:30"), 40),
            (3, 1, 100, ts("2024-05-01 23:50"), 50)]
    t = tables(spark, ACTS, VENUES, [_gig(1, "2024-05-01 23:30")], sets)
    assert [r.ontime for r in gig_lineup(t).collect()] == ["23:30", "23:50", "00:10"]
    assert rows(headline_acts(t).select("actid"), "actid") == [(1,), (3,)]


def test_lineup_of_chosen_gigs(spark):
    sets = (sets_of_gig(1, "2024-05-01 19:00", (1, 0, 30))
            + sets_of_gig(2, "2024-05-02 19:00", (2, 0, 30), (3, 40, 30)))
    gigs = [_gig(1, "2024-05-01 19:00"), _gig(2, "2024-05-02 19:00")]
    t = tables(spark, ACTS, VENUES, gigs, sets)
    chosen = spark.createDataFrame([(2,), (2,), (99,)], "gigid bigint")
    got = [(r.gigid, r.actname, r.ontime, r.offtime) for r in gig_lineup(t, chosen).collect()]
    assert got == [(2, "Two", "19:00", "19:30"), (2, "Three", "19:40", "20:10")]
