"""All audit rules at once, from summaries that the rules share.

Line-ups, gigs and ticket prices are summed up once and stored; the rules then read these summaries.
So each base table is scanned at most twice, however many rules concern it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions import key_text, minutes_between, set_end
from stagehand.model import KEYS, RULES, Rules, Tables
from stagehand.operators import audits
from stagehand.session import stored

c = F.col


def _found(broken: Column, rule: str, table: str, key: Column, detail: Column | str, gigid: Column | None = None) -> Column:
    """The report's row for a rule where ``broken`` holds, else NULL."""
    return F.when(broken, F.struct(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
        (c("gigid") if gigid is None else gigid).cast("long").alias("gigid"), key.alias("row_key"),
        (F.lit(detail) if isinstance(detail, str) else detail).cast("string").alias("detail")))


def _all_found(df: DataFrame, *found: Column) -> DataFrame:
    return df.select(F.inline(F.array_compact(F.array(*found))))


def _once_but(rule: str, found: DataFrame) -> DataFrame:
    """Repeated rows are reported once, but for those of ``rule``."""
    each = F.when(c("rule") == rule, F.monotonically_increasing_id())
    return found.withColumn("each", each).distinct().drop("each")


def _no_parent(missing: Column, table: str, reference: str) -> Column:
    return _found(missing, "foreign_keys", table, key_text(F.lit(table), audits.row_key(table), F.lit(reference)), reference)


def _by_key(table: str, df: DataFrame, *more: Column) -> DataFrame:
    """Each key of a table with its number of ``rows`` and the column rules ``broken`` by any of them."""
    broken = [audits.broken_rule(F.max(F.coalesce(cond, F.lit(False))), column, check)
              for cond, column, check in audits.column_rules(table)]
    return df.groupBy(*KEYS[table]).agg(F.count(F.lit(1)).alias("rows"),
                                        F.array_compact(F.array(*broken)).alias("broken"), *more)


def _column_key(table: str, column: Column, check: Column) -> Column:
    return key_text(F.lit(table), audits.row_key(table), column, check)


def _repeated(table: str, gigid: Column) -> Column:
    return _found(c("rows") > 1, "primary_keys", table, key_text(F.lit(table), audits.row_key(table)), c("rows"), gigid)


def _declared(table: str, keys: DataFrame, *more: Column) -> DataFrame:
    """Broken column rules, repeated keys and what else is ``_found``, from ``_by_key``."""
    gigid = c("gigid") if "gigid" in KEYS[table] else F.lit(None)
    columns = F.transform("broken", lambda b: _found(
        F.lit(True), "columns", table, _column_key(table, b["column_name"], b["check"]), b["check"], gigid))
    return keys.select(F.inline(F.concat(columns, F.array_compact(F.array(_repeated(table, gigid), *more)))))


def _ticket_groups(ticket: DataFrame) -> DataFrame:
    """In one scan: ids held by several tickets (``by_price`` 0), and the number of ``rows`` for each gig,
    tier and cost (``by_price`` 1)."""
    columns = ["ticketid", "gigid", "pricetype", "cost"]
    return (ticket.select(*columns, c("gigid").alias("of_gig"))
            .groupingSets([columns[:1], columns[1:]], *columns)
            .agg(F.grouping("ticketid").alias("by_price"), F.count(F.lit(1)).alias("rows"), F.min("of_gig").alias("of_gig"))
            .where("by_price = 1 or rows > 1"))


def _ticket_rules(t: Tables, groups: DataFrame, gigs: DataFrame) -> DataFrame:
    """Prices are judged for each gig, tier and cost; only the wrong ones are looked up among the tickets."""
    known = gigs.select("gigid", "gigstatus", F.lit(True).alias("known"))
    wrong = stored(audits.priced(groups.where("by_price = 1").select("gigid", "pricetype", "cost"), t.gig_ticket, known)
                   .where("problem is not null or known is null")
                   .select(c("gigid").alias("_gig"), c("pricetype").alias("_type"), c("cost").alias("_cost"),
                           "problem", c("known").isNull().alias("no_gig")), "audit-wrong-prices")
    same = c("gigid").eqNullSafe(c("_gig")) & c("pricetype").eqNullSafe(c("_type")) & c("cost").eqNullSafe(c("_cost"))
    columns = [_found(cond, "columns", "ticket", _column_key("ticket", F.lit(column), F.lit(check)), check)
               for cond, column, check in audits.column_rules("ticket")]
    no_tier = (c("problem") == "no_tier") & c("gigid").isNotNull() & c("pricetype").isNotNull()
    found = _all_found(
        t.ticket.join(wrong, same, "left"), *columns,
        _no_parent(c("no_gig") & c("gigid").isNotNull(), "ticket", "ticket.gigid"),
        _no_parent(no_tier, "ticket", "ticket.tier"),
        _found(c("problem").isNotNull(), "ticket_cost", "ticket", key_text("ticketid"), c("problem")))
    return _once_but("ticket_cost", found).union(_all_found(groups.where("by_price = 0"), _repeated("ticket", c("of_gig"))))


def _gig_rules(gigs: DataFrame, venue: DataFrame, rules: Rules) -> DataFrame:
    key, minutes = key_text("gigid"), minutes_between("gigdatetime", "last_end")
    curfew = audits.curfew_of(c("gigdatetime"), F.coalesce("loud", F.lit(False)), rules)
    alone = _all_found(
        gigs,
        _found(F.hour("gigdatetime") < rules.earliest_start_hour, "start_window", "gig", key, c("gigdatetime")),
        _found(c("first_ontime") != c("gigdatetime"), "first_set", "gig", key, c("first_ontime")),
        _found(minutes < rules.min_gig_length, "min_length", "gig", key, minutes),
        _found(c("last_end") > curfew, "curfew", "gig", key, c("last_end")))
    placed = gigs.join(venue.select("venueid", "capacity", F.lit(True).alias("known")), "venueid", "left")
    missing = _no_parent(c("venueid").isNotNull() & c("known").isNull(), "gig", "gig.venueid")
    full = _found(c("tickets") > c("capacity"), "capacity", "gig", key, F.concat_ws("/", "tickets", "capacity"))
    return alone.union(_once_but("capacity", _all_found(placed, full, missing)))


def _set_rules(sets: DataFrame, gigs: DataFrame, rules: Rules) -> DataFrame:
    playing = sets.select("actid", "gigid", "ontime", "duration", "endtime")
    going = gigs.where("gigstatus = 'G'")
    live = playing.join(going, "gigid", "left_semi")
    spans = going.select("venueid", "gigid", c("gigdatetime").alias("starttime"),
                         F.coalesce("last_end", "gigdatetime").alias("endtime"))
    fees = sets.groupBy("gigid", "actid").agg(F.min("min_fee").alias("min_fee"), F.max("max_fee").alias("max_fee"))
    orphans = sets.join(gigs.select("gigid", F.lit(True).alias("known")).distinct(), "gigid", "left")
    yes, none = F.lit(True), F.lit(None)
    one, two = key_text("gigid", "actid", "ontime"), key_text("actid", "gigid_a", "ontime_a", "gigid_b", "ontime_b")
    return reduce(DataFrame.union, [
        _all_found(playing, _found(audits.bad_length(rules), "set_length", "act_gig", key_text("actid", "gigid", "ontime"),
                                   c("duration"))),
        _all_found(audits.overlapping_sets(playing), _found(
            yes, "set_overlap", "act_gig", key_text("gigid", "actid_a", "ontime_a", "actid_b", "ontime_b"), none)),
        _all_found(audits.interval_gaps(playing), _found(audits.bad_gap(rules), "intervals", "act_gig", one, c("gap_minutes"))),
        _all_found(audits.same_act_breaks(playing), _found(yes, "same_act_break", "act_gig", one, none)),
        _all_found(audits.double_bookings(live, live), _found(yes, "act_double_booking", "act_gig", two, none, c("gigid_a"))),
        _all_found(audits.travel_gaps(live, live, rules), _found(
            yes, "act_travel", "act_gig", two, c("gap_minutes"), c("gigid_a"))),
        _all_found(audits.turnaround_clashes(spans, spans, rules), _found(
            yes, "venue_turnaround", "gig", key_text("venueid", "gigid_a", "gigid_b"), c("gap_minutes"), c("gigid_a"))),
        _all_found(fees, _found(c("min_fee") != c("max_fee"), "single_fee", "act_gig", key_text("gigid", "actid"),
                                F.concat_ws("..", "min_fee", "max_fee"))),
        _all_found(orphans, _no_parent(c("actid").isNotNull() & c("loud").isNull(), "act_gig", "act_gig.actid"),
                   _no_parent(c("gigid").isNotNull() & c("known").isNull(), "act_gig", "act_gig.gigid")).distinct(),
    ])


def audit_all(t: Tables, rules: Rules = RULES) -> DataFrame:
    """Every violation of every rule: (rule, table_name, gigid, row_key, detail).

    Nothing stops at the first failure; row counts per rule equal the row counts of the single audits.
    """
    loud = F.max(F.coalesce(c("genre").isin(*rules.loud_genres), F.lit(False))).alias("loud")
    acts = stored(_by_key("act", t.act, loud), "audit-acts")
    # An act without a row leaves ``loud`` NULL.
    sets = stored(t.act_gig.groupBy("actid", "gigid", "ontime", "duration")
                  .agg(F.min("actgigfee").alias("min_fee"), F.max("actgigfee").alias("max_fee"))
                  .join(acts.select("actid", "loud"), "actid", "left").withColumn("endtime", set_end()), "audit-sets")
    tickets = stored(_ticket_groups(t.ticket), "audit-tickets")
    line_ups = sets.groupBy("gigid").agg(F.min("ontime").alias("first_ontime"), F.max("endtime").alias("last_end"),
                                         F.max("loud").alias("loud"))
    sold = tickets.where("by_price = 1").groupBy("gigid").agg(F.sum("rows").alias("tickets"))
    gigs = stored(t.gig.select("gigid", "venueid", "gigdatetime", "gigstatus")
                  .join(line_ups, "gigid", "left").join(sold, "gigid", "left"), "audit-gigs")

    known = gigs.select("gigid", F.lit(True).alias("known")).distinct()
    tiers = _by_key("gig_ticket", t.gig_ticket).join(known, "gigid", "left")
    no_gig = _no_parent(c("gigid").isNotNull() & c("known").isNull(), "gig_ticket", "gig_ticket.gigid")
    return reduce(DataFrame.union, [
        _declared("act", acts), _declared("venue", _by_key("venue", t.venue)), _declared("gig", _by_key("gig", t.gig)),
        _declared("act_gig", _by_key("act_gig", t.act_gig)), _declared("gig_ticket", tiers, no_gig),
        _gig_rules(gigs, t.venue, rules), _set_rules(sets, gigs, rules), _ticket_rules(t, tickets, gigs)])


def violation_summary(t: Tables, rules: Rules = RULES) -> DataFrame:
    """(rule, table_name, violations, gigs) for each rule and table with violations."""
    return (audit_all(t, rules).groupBy("rule", "table_name")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.count_distinct("gigid").alias("gigs")))
