"""All rules at once: the same violations as the single audits, from few scans."""

from collections import Counter

from stagehand.operators import audits, full_audit
from stagehand.sources import load_tables
from tests.builders import rows, sets_of_gig, tables, ts

RULES = ["columns", "primary_keys", "foreign_keys", "set_length", "start_window", "first_set", "set_overlap", "intervals",
         "same_act_break", "act_double_booking", "act_travel", "venue_turnaround", "min_length", "curfew", "single_fee",
         "ticket_cost", "capacity"]


def _single_counts(t) -> dict[str, int]:
    counts = {rule: getattr(audits, f"audit_{rule}")(t).count() for rule in RULES}
    return {rule: n for rule, n in counts.items() if n}


def test_counts_each_rule(spark):
    sets = sets_of_gig(1, "2024-05-01 19:00", (1, 0, 14), (2, 16, 30))
    t = tables(spark, [(1, "One", "jazz", 5), (2, "Two", None, 5)], [(1, "Hall", 10, 2)],
               [(1, 1, "g", ts("2024-05-01 19:00"), "G")], sets)
    by_rule = {r.rule: r.violations for r in full_audit.violation_summary(t).collect()}
    assert by_rule == {"set_length": 1, "intervals": 1, "min_length": 1}


def test_nulls_orphans_and_repeated_rows(spark):
    """Made-up rows that break each table's rules, some of them twice."""
    start = ts("2024-05-01 08:00")
    gig = (1, 1, "g", start, "G")
    t = tables(
        spark, [(1, "One", "rock", 5), (1, "One", "rock", 5), (None, None, "pop", -1)], [(1, "Hall", 10, 2), (2, "Nil", 1, 0)],
        [gig, gig, (2, 9, "orphan", start, "X"), (None, None, None, None, None)],
        [(1, 1, 5, start, 20), (1, 1, 5, start, 20), (1, 1, 6, start, 95), (7, 8, 5, None, 20), (None, None, None, None, None)],
        [(1, "A", 10), (1, "A", 10), (8, "A", -3), (None, None, None)],
        [(1, 1, "p", "e", "A", 10), (1, 1, "p", "e", "A", 10), (2, 1, "p", "e", "A", 11), (2, 1, "p", "e", "A", 11),
         (3, 1, "p", "e", "C", 10), (4, 8, "p", "e", "A", -3), (5, None, None, None, None, None), (6, 2, "p", "e", "A", 1)])
    found = full_audit.audit_all(t)
    assert Counter(r.rule for r in found.collect()) == _single_counts(t)
    tickets = rows(found.where("table_name = 'ticket' and rule != 'columns'").select("rule", "gigid", "row_key", "detail"),
                   "rule", "row_key")
    assert tickets == [
        ("foreign_keys", 1, "ticket|3|ticket.tier", "ticket.tier"),
        ("foreign_keys", 8, "ticket|4|ticket.gigid", "ticket.gigid"),
        ("foreign_keys", 2, "ticket|6|ticket.tier", "ticket.tier"),
        ("primary_keys", 1, "ticket|1", "2"), ("primary_keys", 1, "ticket|2", "2"),
        # Gig 1 has two rows, and ticket 2 as well.
        *[("ticket_cost", 1, "2", "wrong_cost")] * 4, *[("ticket_cost", 1, "3", "no_tier")] * 2,
        ("ticket_cost", None, "5", "no_tier"), ("ticket_cost", 2, "6", "no_tier")]


def test_each_base_table_is_scanned_at_most_twice(spark, sf0001, monkeypatch):
    plans = []

    def noted(df, purpose):
        plans.append(df)
        return stored(df, purpose)

    stored = full_audit.stored
    monkeypatch.setattr(full_audit, "stored", noted)
    plans.append(full_audit.audit_all(load_tables(spark, sf0001)))
    scans = Counter()
    for df in plans:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        scans.update(leaves.apply(i).relation().location().rootPaths().head().getName() for i in range(leaves.size()))
    base = {name: n for name, n in scans.items() if name.endswith(".parquet")}
    assert len(base) == 6 and max(base.values()) <= 2, base
