"""Whole-table rule audits: one row per violation, empty when a rule holds.

Each scheduling rule is checked over all rows at once with aggregates,
windows split into time buckets, and band joins, instead of row-by-row
checks on every write.  ``full_audit.audit_all`` applies all rules at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions import (
    band_join, epoch_minutes, key_text, max_before, minutes_between, plus_minutes,
    previous_row, set_end,
)
from stagehand.model import BASE_SCHEMAS, KEYS, MONEY, NULLABLE, ONE_CHAR, RULES, TEXT_LIMIT, Rules, Tables
from stagehand.operators.lineups import gig_spans, going_ahead, last_set_end

DAY = 1440
HOUR = 60

def row_key(table: str) -> Column:
    """A row's key values as text joined by '|', in key order."""
    return key_text(*KEYS[table])


def column_rules(table: str) -> list[tuple[Column, str, str]]:
    """Each declared column rule of ``table``: when a row breaks it, the column and the check."""
    checks: list[tuple[Column, str, str]] = []

    def add(cond: Column, column: str, check: str) -> None:
        checks.append((cond, column, check))

    for f in BASE_SCHEMAS[table].fields:
        c = F.col(f.name)
        if (table, f.name) not in NULLABLE:
            add(c.isNull(), f.name, "null")
        if (table, f.name) in MONEY:
            add(c < 0, f.name, "negative")
        if (table, f.name) in ONE_CHAR:
            add(F.length(c) != 1, f.name, "length")
        elif f.dataType.simpleString() == "string":
            add(F.length(c) > TEXT_LIMIT, f.name, "length")
    if table == "venue":
        add(F.col("capacity") <= 0, "capacity", "capacity")
    if table == "gig":
        add(~F.col("gigstatus").isin("G", "C"), "gigstatus", "status")
    return checks


def broken_rule(cond: Column, column: str, check: str) -> Column:
    """struct(column_name, check) where ``cond`` holds, else NULL."""
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check")))


def column_checks(table: str) -> list[Column]:
    """One expression per declared column rule of ``table``: a struct(column_name, check)
    when the row breaks it, else NULL."""
    return [broken_rule(*rule) for rule in column_rules(table)]


def audit_columns(t: Tables) -> DataFrame:
    """(table_name, row_key, column_name, check): NULLs, negative money, capacity <= 0,
    unknown status and over-long text, one row per distinct violation."""
    parts = [df.select(F.lit(n).alias("table_name"), row_key(n).alias("row_key"),
                       F.inline(F.array_compact(F.array(*column_checks(n))))) for n, df in t.items()]
    return reduce(DataFrame.unionByName, parts).distinct()


def audit_primary_keys(t: Tables) -> DataFrame:
    """(table_name, row_key, occurrences) for key values held by two or more rows."""
    parts = [df.groupBy(*KEYS[n]).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
             .select(F.lit(n).alias("table_name"), row_key(n).alias("row_key"), "occurrences")
             for n, df in t.items()]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_misses(t: Tables) -> list[tuple[str, str, DataFrame]]:
    """(child table, reference name, child rows without a parent) for every reference."""
    def miss(child: DataFrame, parent: DataFrame, cols: list[str]) -> DataFrame:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        return child.where(present).join(parent.select(*cols).distinct(), cols, "left_anti")

    return [
        ("gig", "gig.venueid", miss(t.gig, t.venue, ["venueid"])),
        ("act_gig", "act_gig.actid", miss(t.act_gig, t.act, ["actid"])),
        ("act_gig", "act_gig.gigid", miss(t.act_gig, t.gig, ["gigid"])),
        ("gig_ticket", "gig_ticket.gigid", miss(t.gig_ticket, t.gig, ["gigid"])),
        ("ticket", "ticket.gigid", miss(t.ticket, t.gig, ["gigid"])),
        ("ticket", "ticket.tier", miss(t.ticket, t.gig_ticket, ["gigid", "pricetype"])),
    ]


def audit_foreign_keys(t: Tables) -> DataFrame:
    """(table_name, row_key, reference) for child rows whose parent row is missing."""
    parts = [rows.select(F.lit(n).alias("table_name"), row_key(n).alias("row_key"), F.lit(ref).alias("reference"))
             for n, ref, rows in foreign_key_misses(t)]
    return reduce(DataFrame.unionByName, parts).distinct()


def bad_length(rules: Rules) -> Column:
    """Whether a set is too short or too long."""
    return (F.col("duration") < rules.min_set) | (F.col("duration") > rules.max_set)


def audit_set_length(t: Tables, rules: Rules = RULES) -> DataFrame:
    """Distinct sets shorter than 15 or longer than 90 minutes."""
    return (t.act_gig.where(bad_length(rules))
            .select("actid", "gigid", "ontime", "duration").distinct())


def audit_start_window(t: Tables, rules: Rules = RULES) -> DataFrame:
    """Gigs starting before 09:00 in the day (any status)."""
    return (t.gig.where(F.hour("gigdatetime") < rules.earliest_start_hour)
            .select("gigid", "gigdatetime"))


def audit_first_set(t: Tables) -> DataFrame:
    """Gigs whose earliest set does not start at the gig's start."""
    first = t.act_gig.groupBy("gigid").agg(F.min("ontime").alias("first_ontime"))
    return (t.gig.select("gigid", "gigdatetime").join(first, "gigid")
            .where(F.col("first_ontime") != F.col("gigdatetime")))


def _sets(t: Tables) -> DataFrame:
    return sets_of(t.act_gig)


def sets_of(act_gig: DataFrame) -> DataFrame:
    """Distinct sets (actid, gigid, ontime, duration) with their ``endtime``."""
    return (act_gig.select("actid", "gigid", "ontime", "duration").distinct()
            .withColumn("endtime", set_end()))


def _side(df: DataFrame, suffix: str, keep: list[str]) -> DataFrame:
    return df.select(*keep, *[F.col(c).alias(c + suffix) for c in df.columns if c not in keep])


def overlapping_sets(sets: DataFrame) -> DataFrame:
    """Unordered pairs of sets in one gig whose playing times overlap; touching ends pass.

    A band join on (gigid, hour): the set that starts later (or at the same
    time, with the larger actid) must start inside the earlier set.
    """
    a, b = _side(sets, "_a", ["gigid"]), _side(sets, "_b", ["gigid"])
    pairs = band_join(a, b, ["gigid"], F.col("ontime_a"), F.col("endtime_a"), F.col("ontime_b"),
                      HOUR)
    same_start = F.col("ontime_a") == F.col("ontime_b")
    first = (F.col("ontime_a") < F.col("ontime_b")) | (same_start & (
        (F.col("actid_a") < F.col("actid_b"))
        | ((F.col("actid_a") == F.col("actid_b")) & (F.col("duration_a") < F.col("duration_b")))))
    overlap = (F.col("ontime_a") < F.col("endtime_b")) & (F.col("ontime_b") < F.col("endtime_a"))
    return pairs.where(first & overlap)


def audit_set_overlap(t: Tables) -> DataFrame:
    """Unordered pairs of sets within one gig whose playing times overlap."""
    return (overlapping_sets(_sets(t))
            .select("gigid", "actid_a", "ontime_a", "actid_b", "ontime_b"))


def _hour_bucket(ts: str) -> Column:
    return F.call_function("div", epoch_minutes(ts), F.lit(HOUR))


def interval_gaps(sets: DataFrame) -> DataFrame:
    """Sets with ``gap_minutes``: start minus the latest end of all earlier sets of the gig
    (by ontime, actid, duration); NULL for a gig's first set."""
    ordered = max_before(sets, ["gigid"], ["ontime", "actid", "duration"], "endtime",
                         _hour_bucket("ontime"), "prev_end")
    return ordered.withColumn("gap_minutes", minutes_between("prev_end", "ontime"))


def bad_gap(rules: Rules) -> Column:
    """Whether the ``gap_minutes`` before a set are too few or too many; none at all is fine."""
    g = F.col("gap_minutes")
    return ((g > 0) & (g < rules.min_interval)) | (g > rules.max_interval)


def audit_intervals(t: Tables, rules: Rules = RULES) -> DataFrame:
    """Sets preceded by a positive gap outside 10..30 minutes (gap 0 is allowed)."""
    return (interval_gaps(_sets(t)).where(bad_gap(rules))
            .select("gigid", "actid", "ontime", "gap_minutes"))


def same_act_breaks(sets: DataFrame) -> DataFrame:
    """Sets whose immediate predecessor in the gig is the same act, ending exactly at its start."""
    prev = previous_row(sets, ["gigid"], ["ontime", "actid", "duration"], ["actid", "endtime"],
                        _hour_bucket("ontime"))
    return prev.where((F.col("prev_actid") == F.col("actid"))
                      & (F.col("prev_endtime") == F.col("ontime")))


def audit_same_act_break(t: Tables) -> DataFrame:
    """Sets where an act plays again straight after its own previous set, with no break."""
    return same_act_breaks(_sets(t)).select("gigid", "actid", "ontime")


def _live_sets(t: Tables) -> DataFrame:
    return (t.act_gig.join(going_ahead(t), "gigid", "left_semi")
            .select("actid", "gigid", "ontime", "duration").distinct()
            .withColumn("endtime", set_end()))


def double_bookings(sets_a: DataFrame, sets_b: DataFrame) -> DataFrame:
    """Pairs of one act's sets in different gigs that overlap; a first in (ontime, gigid)."""
    a, b = _side(sets_a, "_a", ["actid"]), _side(sets_b, "_b", ["actid"])
    pairs = band_join(a, b, ["actid"], F.col("ontime_a"), F.col("endtime_a"), F.col("ontime_b"),
                      DAY)
    first = (F.col("ontime_a") < F.col("ontime_b")) | (
        (F.col("ontime_a") == F.col("ontime_b")) & (F.col("gigid_a") < F.col("gigid_b")))
    overlap = (F.col("ontime_a") < F.col("endtime_b")) & (F.col("ontime_b") < F.col("endtime_a"))
    return pairs.where((F.col("gigid_a") != F.col("gigid_b")) & first & overlap)


def audit_act_double_booking(t: Tables) -> DataFrame:
    """Unordered pairs of an act's overlapping sets in two different going-ahead gigs.

    A band join on (actid, day): each set only meets the act's sets that start
    on the days it covers, so a popular act's long history is never paired up
    in full.
    """
    s = _live_sets(t)
    return (double_bookings(s, s)
            .select("actid", "gigid_a", "ontime_a", "gigid_b", "ontime_b"))


def travel_gaps(sets_a: DataFrame, sets_b: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Ordered pairs (a, b) of an act's sets in different gigs where b starts 0 to 59 minutes
    after a ends, with ``gap_minutes``."""
    a, b = _side(sets_a, "_a", ["actid"]), _side(sets_b, "_b", ["actid"])
    window_end = plus_minutes(F.col("endtime_a"), rules.travel)
    pairs = band_join(a, b, ["actid"], F.col("endtime_a"), window_end, F.col("ontime_b"), DAY)
    ok = ((F.col("gigid_a") != F.col("gigid_b")) & (F.col("ontime_b") >= F.col("endtime_a"))
          & (F.col("ontime_b") < window_end))
    return pairs.where(ok).withColumn("gap_minutes", minutes_between("endtime_a", "ontime_b"))


def audit_act_travel(t: Tables, rules: Rules = RULES) -> DataFrame:
    """Ordered pairs of an act's sets in different going-ahead gigs less than 60 minutes apart."""
    s = _live_sets(t)
    return (travel_gaps(s, s, rules)
            .select("actid", "gigid_a", "ontime_a", "gigid_b", "ontime_b", "gap_minutes"))


def turnaround_clashes(spans_a: DataFrame, spans_b: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Pairs of gigs at one venue where the later starts under 180 minutes after the
    earlier ends (overlaps included); a first in (starttime, gigid)."""
    a, b = _side(spans_a, "_a", ["venueid"]), _side(spans_b, "_b", ["venueid"])
    window_end = plus_minutes(F.col("endtime_a"), rules.turnaround)
    pairs = band_join(a, b, ["venueid"], F.col("starttime_a"), window_end, F.col("starttime_b"),
                      DAY)
    first = (F.col("starttime_a") < F.col("starttime_b")) | (
        (F.col("starttime_a") == F.col("starttime_b")) & (F.col("gigid_a") < F.col("gigid_b")))
    return (pairs.where((F.col("gigid_a") != F.col("gigid_b")) & first
                        & (F.col("starttime_b") < window_end))
            .withColumn("gap_minutes", minutes_between("endtime_a", "starttime_b")))


def audit_venue_turnaround(t: Tables, rules: Rules = RULES) -> DataFrame:
    """Pairs of going-ahead gigs at one venue that overlap or are under 180 minutes apart."""
    spans = (gig_spans(t).where(F.col("gigstatus") == "G")
             .select("venueid", "gigid", "starttime", "endtime"))
    return (turnaround_clashes(spans, spans, rules)
            .select("venueid", "gigid_a", "gigid_b", "gap_minutes"))


def audit_min_length(t: Tables, rules: Rules = RULES) -> DataFrame:
    """Gigs whose last set ends under 60 minutes after the gig starts."""
    return (t.gig.select("gigid", "gigdatetime").join(last_set_end(t), "gigid")
            .select("gigid", minutes_between("gigdatetime", "last_end").alias("minutes"))
            .where(F.col("minutes") < rules.min_gig_length))


def curfew_of(start: Column, loud: Column, rules: Rules = RULES) -> Column:
    """23:00 on the start date for a gig with a rock or pop act, else 01:00 the next day."""
    midnight = F.to_date(start).cast("timestamp_ntz")
    hours = F.when(loud, F.lit(rules.loud_curfew_hour)).otherwise(F.lit(rules.late_curfew_hour))
    return F.timestamp_add("HOUR", hours, midnight)


def audit_curfew(t: Tables, rules: Rules = RULES) -> DataFrame:
    """Gigs ending after curfew.  Genres match exactly: 'Rock', 'rock ' and NULL are not loud."""
    loud_acts = t.act.where(F.col("genre").isin(*rules.loud_genres)).select("actid")
    loud_gigs = (t.act_gig.join(loud_acts, "actid", "left_semi").select("gigid").distinct()
                 .withColumn("loud", F.lit(True)))
    return (
        t.gig.select("gigid", "gigdatetime").join(last_set_end(t), "gigid")
        .join(loud_gigs, "gigid", "left")
        .select("gigid", F.col("last_end").alias("endtime"),
                curfew_of(F.col("gigdatetime"), F.coalesce("loud", F.lit(False)), rules)
                .alias("curfew"))
        .where(F.col("endtime") > F.col("curfew"))
    )


def audit_single_fee(t: Tables) -> DataFrame:
    """(gigid, actid, min_fee, max_fee) where an act's sets in one gig carry different fees."""
    return (t.act_gig.groupBy("gigid", "actid")
            .agg(F.min("actgigfee").alias("min_fee"), F.max("actgigfee").alias("max_fee"))
            .where(F.col("min_fee") != F.col("max_fee")))


def priced(tickets: DataFrame, gig_ticket: DataFrame, gigs: DataFrame) -> DataFrame:
    """``tickets`` with the list ``price`` of their tier, the columns of ``gigs``, and ``problem``:
    'no_tier', 'wrong_cost' or NULL."""
    tiers = (gig_ticket.groupBy("gigid", "pricetype").agg(F.min("price").alias("price"))
             .withColumn("_tier", F.lit(True)))
    cancelled_ok = (F.col("gigstatus") == "C") & ((F.col("cost") == 0)
                                                  | (F.col("cost") == F.col("price")))
    problem = (F.when(F.col("_tier").isNull(), F.lit("no_tier"))
               .when(~F.col("cost").eqNullSafe(F.col("price")) & ~F.coalesce(cancelled_ok, F.lit(False)),
                     F.lit("wrong_cost")))
    return (tickets.join(tiers, ["gigid", "pricetype"], "left").join(gigs, "gigid", "left")
            .withColumn("problem", problem))


def audit_ticket_cost(t: Tables) -> DataFrame:
    """Tickets for a tier the gig lacks ('no_tier'), or charged other than the list price
    ('wrong_cost'); on a cancelled gig a cost of 0 or the price passes."""
    tickets = t.ticket.select("ticketid", "gigid", "pricetype", "cost")
    return (priced(tickets, t.gig_ticket, t.gig.select("gigid", "gigstatus")).where("problem is not null")
            .select("ticketid", "gigid", "pricetype", "cost", "price", "problem"))


def audit_capacity(t: Tables) -> DataFrame:
    """(gigid, tickets, capacity) for gigs at known venues holding more tickets than seats."""
    sold = t.ticket.groupBy("gigid").agg(F.count(F.lit(1)).alias("tickets"))
    return (t.gig.select("gigid", "venueid").join(t.venue.select("venueid", "capacity"), "venueid")
            .join(sold, "gigid", "left")
            .select("gigid", F.coalesce("tickets", F.lit(0)).alias("tickets"), "capacity")
            .where(F.col("tickets") > F.col("capacity")))
