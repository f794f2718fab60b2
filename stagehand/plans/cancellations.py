"""Act cancellations: the coded precheck, line-up rescheduling, gig cancellation,
and applying a batch of cancellation requests as if one at a time."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions import band_join, is_blank, minutes_between, plus_minutes, set_end
from stagehand.model import RULES, Rules, Tables
from stagehand.session import ensure_checkpointing, stored
from stagehand.operators.audits import (
    DAY, double_bookings, interval_gaps, overlapping_sets, same_act_breaks, sets_of, travel_gaps,
)
from stagehand.operators.customers import customers_of
from stagehand.operators.lineups import gig_lineup, headline_acts


def resolve_act_names(act: DataFrame) -> DataFrame:
    """(actname, actid): each exact name resolved to its lowest actid."""
    return act.groupBy("actname").agg(F.min("actid").alias("actid"))


def _requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"]).select("request_id", "gigid", "actname")


# ---------------------------------------------------------------- precheck

def cancellation_precheck(t: Tables, requests: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Decide by the quick single-gap rule between dropping the act and cancelling the gig.

    Each request is judged alone against the stored tables.  With D the act's
    minutes in the gig, L its latest set end, P the latest end <= L and N the
    earliest start > L among other acts' sets, and S the gig start: a headliner
    cancels the gig; else N and P test N-D-P, N alone tests N-D-S (both must
    lie in 10..30), and P alone tests P-S >= 60.
    """
    sets = sets_of(t.act_gig)
    r = (_requests(requests)
         .join(t.gig.select("gigid", "gigstatus", "gigdatetime"), "gigid", "left")
         .join(resolve_act_names(t.act), "actname", "left")
         .join(sets.select("gigid", "actid").distinct().withColumn("_on", F.lit(True)),
               ["gigid", "actid"], "left"))
    reason = (F.when(is_blank("actname"), F.lit("bad_input"))
              .when(F.col("gigid").isNull() | F.col("gigstatus").isNull(), F.lit("unknown_gig"))
              .when(F.col("gigstatus") != "G", F.lit("cancelled_gig"))
              .when(F.col("actid").isNull(), F.lit("unknown_act"))
              .when(F.col("_on").isNull(), F.lit("not_on_bill")))
    judged = r.withColumn("_reason", reason)
    valid = judged.where(F.col("_reason").isNull()).select(
        "request_id", "gigid", F.col("actid").alias("_act"), F.col("gigdatetime").alias("_start"))
    own = F.col("actid") == F.col("_act")
    with_sets = valid.join(sets, "gigid")
    first = with_sets.groupBy("request_id").agg(
        F.sum(F.when(own, F.col("duration"))).cast("long").alias("_d"),
        F.max(F.when(own, F.col("endtime"))).alias("_l"),
        F.max("endtime").alias("_gig_end"))
    second = (with_sets.join(first, "request_id").groupBy("request_id").agg(
        F.max(F.when(~own & (F.col("endtime") <= F.col("_l")), F.col("endtime"))).alias("_p"),
        F.min(F.when(~own & (F.col("ontime") > F.col("_l")), F.col("ontime"))).alias("_n")))
    dec = valid.join(first, "request_id").join(second, "request_id")
    n, p, d = F.col("_n"), F.col("_p"), F.col("_d")
    gap = (F.when(n.isNotNull() & p.isNotNull(), minutes_between(p, n) - d)
           .when(n.isNotNull(), minutes_between("_start", n) - d)
           .when(p.isNotNull(), minutes_between("_start", p)))
    outside = (F.col("gap_minutes") < rules.min_interval) | (F.col("gap_minutes") > rules.max_interval)
    headliner = F.col("_l") == F.col("_gig_end")
    decided = (dec.withColumn("gap_minutes", F.when(~headliner, gap))
               .withColumn("decision", F.when(
                   headliner | (n.isNotNull() & outside)
                   | (n.isNull() & p.isNotNull() & (F.col("gap_minutes") < rules.min_gig_length)),
                   F.lit("cancel_gig")).otherwise(F.lit("drop_act")))
               .withColumn("reason", F.when(headliner, F.lit("headliner")))
               .select("request_id", "decision", "reason", d.alias("cancelled_minutes"),
                       F.col("gap_minutes").cast("long")))
    rejected = judged.where(F.col("_reason").isNotNull()).select(
        "request_id", F.lit("rejected").alias("decision"), F.col("_reason").alias("reason"),
        F.lit(None).cast("long").alias("cancelled_minutes"),
        F.lit(None).cast("long").alias("gap_minutes"))
    return decided.unionByName(rejected)


# ---------------------------------------------------------------- reschedule

def reschedule(act_gig: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the (gigid, actid) pairs in ``removals`` and close the gaps they leave.

    Every remaining set of an affected gig moves earlier by the total duration
    of removed sets that started before it, so intervals are kept.  Returns
    distinct sets with the moved ``ontime`` and the original as ``orig_ontime``.
    The shift comes from joining each gig's few removed sets to its remaining
    sets, not from a window.
    """
    sets = act_gig.select("actid", "gigid", "actgigfee", "ontime", "duration").distinct()
    pairs = removals.select("gigid", "actid").distinct()
    removed = sets.join(pairs, ["gigid", "actid"], "left_semi").select(
        "gigid", F.col("ontime").alias("_r_on"), F.col("duration").alias("_r_dur"))
    kept = sets.join(pairs, ["gigid", "actid"], "left_anti")
    shift = (kept.select("gigid", "actid", "ontime").join(removed, "gigid")
             .where(F.col("_r_on") < F.col("ontime"))
             .groupBy("gigid", "actid", "ontime").agg(F.sum("_r_dur").alias("_shift")))
    return (kept.join(shift, ["gigid", "actid", "ontime"], "left")
            .withColumn("orig_ontime", F.col("ontime"))
            .withColumn("ontime", plus_minutes("ontime", -F.coalesce("_shift", F.lit(0))))
            .drop("_shift"))


def removals_for(t: Tables, requests: DataFrame) -> DataFrame:
    """(gigid, actid) named by requests whose act (exact name, lowest id) plays in the gig."""
    playing = t.act_gig.select("gigid", "actid").distinct()
    return (_requests(requests).join(resolve_act_names(t.act), "actname")
            .select("gigid", "actid").join(playing, ["gigid", "actid"], "left_semi").distinct())


def reschedule_lineup(t: Tables, requests: DataFrame) -> DataFrame:
    """The whole new act_gig after removing every requested act from its gig and closing gaps."""
    return (reschedule(t.act_gig, removals_for(t, requests))
            .select("actid", "gigid", "actgigfee", "ontime", "duration"))


# ---------------------------------------------------------------- cancelling gigs

def apply_gig_cancellations(t: Tables, gigs: DataFrame) -> Tables:
    """Set status 'C' on ``gigs`` and cost 0 on all their tickets; line-ups and prices stay."""
    flag = gigs.select("gigid").distinct().withColumn("_cancel", F.lit(True))
    gig = (t.gig.join(flag, "gigid", "left")
           .withColumn("gigstatus", F.when(F.col("_cancel"), F.lit("C")).otherwise(F.col("gigstatus")))
           .select(*t.gig.columns))
    ticket = (t.ticket.join(flag, "gigid", "left")
              .withColumn("cost", F.when(F.col("_cancel"), F.lit(0).cast("long"))
                          .otherwise(F.col("cost")))
              .select(*t.ticket.columns))
    return t.with_(gig=gig, ticket=ticket)


@dataclass(frozen=True)
class GigCancellation:
    tables: Tables
    refunds: DataFrame     # gigid, tickets_refunded, amount_refunded
    customers: DataFrame   # gigid, customername, customeremail


def headliner_withdrawals(t: Tables, requests: DataFrame) -> DataFrame:
    """Going-ahead gigs for which a request names, by exact name, one of their headliners."""
    return (_requests(requests).select("gigid", "actname")
            .join(headline_acts(t).select("gigid", "actname"), ["gigid", "actname"], "left_semi")
            .select("gigid").distinct())


def cancel_gigs(t: Tables, requests: DataFrame) -> GigCancellation:
    """Cancel gigs whose headliner is withdrawn; report refunds and the customers to contact."""
    gigs = headliner_withdrawals(t, requests)
    paid = t.ticket.groupBy("gigid").agg(F.count(F.lit(1)).alias("tickets_refunded"),
                                         F.sum("cost").alias("_amount"))
    refunds = (gigs.join(paid, "gigid", "left")
               .select("gigid", F.coalesce("tickets_refunded", F.lit(0)).alias("tickets_refunded"),
                       F.coalesce("_amount", F.lit(0)).cast("long").alias("amount_refunded")))
    return GigCancellation(apply_gig_cancellations(t, gigs), refunds, customers_of(t, gigs))


# ---------------------------------------------------------------- cancel_acts

@dataclass(frozen=True)
class ActCancellation:
    tables: Tables
    outcomes: DataFrame    # request_id, gigid, outcome, reason
    lineups: DataFrame     # gig_lineup of gigs that had an act dropped
    customers: DataFrame   # ticket holders of gigs cancelled by the batch


def _interaction_edges(sets: DataFrame, gigs: DataFrame, rules: Rules) -> DataFrame:
    """(gigid, other): gigs with requests that share an act and lie within travel time.

    Dropping an act only moves sets earlier inside the gig's original line-up
    span, so two gigs whose spans (padded by the travel time) do not meet can
    never affect each other's checks.
    """
    span = (sets.join(gigs, "gigid", "left_semi").groupBy("gigid")
            .agg(F.min("ontime").alias("lo"), F.max("endtime").alias("hi")))
    acts = sets.join(gigs, "gigid", "left_semi").select("actid", "gigid").distinct().join(span, "gigid")
    a = acts.select("actid", F.col("gigid").alias("g"), F.col("lo").alias("lo_a"),
                    F.col("hi").alias("hi_a"))
    b = acts.select("actid", F.col("gigid").alias("other"), F.col("lo").alias("lo_b"))
    near = band_join(a, b, ["actid"], plus_minutes(F.col("lo_a"), -rules.travel),
                     plus_minutes(F.col("hi_a"), rules.travel), F.col("lo_b"), DAY)
    one_way = near.where(F.col("g") != F.col("other")).select(F.col("g").alias("gigid"), "other")
    both = one_way.unionByName(one_way.select(F.col("other").alias("gigid"),
                                              F.col("gigid").alias("other")))
    return both.distinct()


def _lineup_breaks(trial: DataFrame, gigs: DataFrame, rules: Rules) -> DataFrame:
    """Gig ids whose trial line-up breaks a line-up rule or has no sets left."""
    s = trial.withColumn("endtime", set_end())
    agg = (gigs.join(s.groupBy("gigid").agg(F.min("ontime").alias("_first"),
                                          F.max("endtime").alias("_last")), "gigid", "left"))
    empty_or_short = agg.where(
        F.col("_first").isNull() | (F.col("_first") != F.col("_start"))
        | (minutes_between("_start", "_last") < rules.min_gig_length)).select("gigid")
    overlap = overlapping_sets(s).select("gigid")
    g = F.col("gap_minutes")
    gaps = (interval_gaps(s).where(((g > 0) & (g < rules.min_interval)) | (g > rules.max_interval))
            .select("gigid"))
    breaks = same_act_breaks(s).select("gigid")
    return reduce(DataFrame.unionByName, [empty_or_short, overlap, gaps, breaks]).distinct()


def _travel_clashes(moved: DataFrame, others: DataFrame, rules: Rules) -> DataFrame:
    """Gig ids of moved sets that double-book their act or leave it under the travel time."""
    m = moved.withColumn("endtime", set_end()).select("actid", "gigid", "ontime", "duration",
                                                       "endtime")
    o = others.withColumn("endtime", set_end()).select("actid", "gigid", "ontime", "duration",
                                                        "endtime")
    hits = [double_bookings(m, o).select(F.col("gigid_a").alias("gigid")),
            double_bookings(o, m).select(F.col("gigid_b").alias("gigid")),
            travel_gaps(m, o, rules).select(F.col("gigid_a").alias("gigid")),
            travel_gaps(o, m, rules).select(F.col("gigid_b").alias("gigid"))]
    return reduce(DataFrame.unionByName, hits).distinct()


def _with_trials(sets: DataFrame, ready: DataFrame) -> DataFrame:
    """``sets`` with what the ``ready`` requests (one for a gig) would change, as ``reschedule`` does.

    Adds ``request_id`` and ``start`` of the gig's request, ``removed`` for the act's own sets, and
    ``trial_ontime``, when the set would start.
    """
    cuts = (sets.join(ready.select("gigid", "actid"), ["gigid", "actid"], "left_semi")
            .groupBy("gigid").agg(F.collect_list(F.struct("ontime", "duration")).alias("cuts")))
    asked = ready.select("gigid", "request_id", F.col("_start").alias("start"), F.col("actid").alias("asked_act"))
    shift = F.aggregate(F.filter("cuts", lambda c: c["ontime"] < F.col("ontime")), F.lit(0),
                        lambda n, c: n + c["duration"])
    return (sets.join(asked.join(cuts, "gigid", "left"), "gigid", "left")
            .withColumn("removed", F.coalesce(F.col("actid") == F.col("asked_act"), F.lit(False)))
            .withColumn("trial_ontime", plus_minutes("ontime", -F.coalesce(shift, F.lit(0))))
            .drop("asked_act", "cuts"))


def _after(sets: DataFrame, judged: DataFrame) -> DataFrame:
    """The sets once the trials of gigs with outcome 'act_dropped' are real.

    ``changed`` marks their gigs; ``live`` ends with the gig's cancellation, which keeps the line-up.
    """
    dropped = F.coalesce(F.col("outcome") == "act_dropped", F.lit(False))
    cancelled = F.coalesce(F.col("outcome") == "gig_cancelled", F.lit(False))
    return (sets.join(judged.select("gigid", "outcome"), "gigid", "left").where(~(dropped & F.col("removed")))
            .select("actid", "gigid", "actgigfee", F.when(dropped, F.col("trial_ontime")).otherwise(F.col("ontime")).alias("ontime"),
                    "duration", (F.col("live") & ~cancelled).alias("live"), (F.col("changed") | dropped).alias("changed")))


def _ready(pending: DataFrame, edges: DataFrame) -> DataFrame:
    """The first pending request of each gig that no earlier one of a neighbouring gig can affect."""
    first = pending.groupBy("gigid").agg(F.min("request_id").alias("request_id"))
    blocked = (edges.join(first.select(F.col("gigid").alias("other"), F.col("request_id").alias("earlier")), "other")
               .join(first, "gigid").where("earlier < request_id").select("request_id").distinct())
    return pending.join(first, ["gigid", "request_id"], "left_semi").join(blocked, "request_id", "left_anti")


def _judged(sets: DataFrame, rules: Rules) -> DataFrame:
    """(gigid, by_request, outcome) for every request in ``sets``, which come from ``_with_trials``."""
    asked = sets.where("request_id is not null")
    end = set_end()
    gigs = asked.groupBy("gigid").agg(F.first("request_id").alias("by_request"), F.first("start").alias("_start"),
                                      F.max(end).alias("gig_end"), F.max(F.when(F.col("removed"), end)).alias("act_end"))
    trial = asked.where(~F.col("removed")).select("actid", "gigid", "duration", F.col("trial_ontime").alias("ontime"),
                                                  (F.col("trial_ontime") != F.col("ontime")).alias("moved"))
    bad = _lineup_breaks(trial, gigs.select("gigid", "_start"), rules).unionByName(
        _travel_clashes(trial.where("moved"), sets.where("live"), rules)).distinct().withColumn("bad", F.lit(True))
    return gigs.join(bad, "gigid", "left").select(
        "gigid", "by_request", F.when(F.col("act_end").isNull(), F.lit("rejected"))
        .when((F.col("act_end") == F.col("gig_end")) | F.col("bad"), F.lit("gig_cancelled"))
        .otherwise(F.lit("act_dropped")).alias("outcome"))


def _settle(asks: DataFrame, judged: DataFrame, round_no: int) -> DataFrame:
    """``asks`` with the outcome of those judged, and of others that can now only be rejected.

    These name a gig just cancelled or an act just dropped from it.
    """
    own = F.col("request_id") == F.col("by_request")
    same_act = F.col("judged_act") == F.col("actid")
    acts = asks.select(F.col("request_id").alias("by_request"), F.col("actid").alias("judged_act"))
    j = judged.join(acts, "by_request").withColumnRenamed("outcome", "judged")
    new = F.col("outcome").isNull() & F.col("by_request").isNotNull()
    gone, left_bill = F.col("judged") == "gig_cancelled", (F.col("judged") == "act_dropped") & same_act
    return asks.join(j, "gigid", "left").select(
        "request_id", "gigid", "actid", "_start",
        F.when(new & own, F.col("judged")).when(new & (gone | left_bill), F.lit("rejected"))
        .otherwise(F.col("outcome")).alias("outcome"),
        F.when(new & ~own & gone, F.lit("cancelled_gig"))
        .when(new & (~own & left_bill | own & (F.col("judged") == "rejected")), F.lit("not_on_bill"))
        .otherwise(F.col("reason")).alias("reason"),
        F.when(new & own, F.lit(round_no)).otherwise(F.col("round")).alias("round"))


def cancel_acts(t: Tables, requests: DataFrame, rules: Rules = RULES) -> ActCancellation:
    """Apply act cancellations with the result of taking them one at a time in request_id order.

    A valid request cancels its gig when the act headlines, or when dropping
    the act (as ``reschedule``) would leave a line-up that breaks a line-up
    rule, has no sets, or puts a moved set in a double booking or under the
    travel time with another going-ahead gig; otherwise the act is dropped.

    Requests that can change data (an act on the initial bill of a
    going-ahead gig) are processed in rounds.  A request joins a round when no
    earlier unprocessed request concerns its gig or a gig that shares an act
    with it within travel time; such requests cannot see each other's effects,
    so judging them together gives the serial result.  Two tables hold the state: the sets, with what the
    round's requests would change, and the requests with their outcomes.  Each round writes both once
    with ``checkpoint()`` and reads only the last ones, so plans do not grow.  Other requests can only
    be rejected; their reason is settled at the end from when their gig was cancelled.
    """
    ensure_checkpointing(t.gig.sparkSession)
    sets = sets_of(t.act_gig)
    full_sets = t.act_gig.select("actid", "gigid", "actgigfee", "ontime", "duration").distinct()
    gigs = t.gig.select("gigid", "gigstatus", F.col("gigdatetime").alias("_start"))
    on_bill = sets.select("gigid", "actid").distinct().withColumn("_on", F.lit(True))
    r = (_requests(requests).join(gigs, "gigid", "left")
         .join(resolve_act_names(t.act), "actname", "left")
         .join(on_bill, ["gigid", "actid"], "left"))
    static = (F.when(is_blank("actname"), F.lit("bad_input"))
              .when(F.col("gigid").isNull() | F.col("gigstatus").isNull(), F.lit("unknown_gig"))
              .when(F.col("gigstatus") != "G", F.lit("cancelled_gig")))
    r = r.withColumn("_static", static).checkpoint()
    rejected = F.lit("rejected").alias("outcome")
    fixed = r.where(F.col("_static").isNotNull()).select("request_id", "gigid", rejected, F.col("_static").alias("reason"))
    live = r.where(F.col("_static").isNull())
    no_effect = live.where(F.col("_on").isNull()).select("request_id", "gigid", rejected, F.when(
        F.col("actid").isNull(), F.lit("unknown_act")).otherwise(F.lit("not_on_bill")).alias("reason"))
    none = F.lit(None)
    asks = live.where(F.col("_on").isNotNull()).select(
        "request_id", "gigid", "actid", "_start", none.cast("string").alias("outcome"), none.cast("string").alias("reason"),
        none.cast("int").alias("round"))

    # Everything a round can touch: sets of the requested gigs and, for the
    # travel checks, the going-ahead sets of the acts that play in them.
    asked = asks.select("gigid").distinct()
    edges = _interaction_edges(sets, asked, rules).checkpoint()
    asked_sets = full_sets.join(asked, "gigid", "left_semi")
    other_gigs = t.gig.where(F.col("gigstatus") == "G").select("gigid").join(asked, "gigid", "left_anti")
    state = (full_sets.join(other_gigs, "gigid", "left_semi")
             .join(asked_sets.select("actid").distinct(), "actid", "left_semi").unionByName(asked_sets)
             .withColumn("live", F.lit(True)).withColumn("changed", F.lit(False)))

    for round_no in count():  # each round settles at least one request
        pending = asks.where(F.col("outcome").isNull())
        if pending.isEmpty():
            break
        trials = _with_trials(state, _ready(pending, edges)).checkpoint()
        asks = _settle(asks, _judged(trials, rules), round_no).checkpoint()
        state = _after(trials, asks.where(F.col("round") == round_no))

    cancelled = asks.where(F.col("outcome") == "gig_cancelled").select("gigid", F.col("request_id").alias("by_request"))
    open_reason = F.col("reason").isin("unknown_act", "not_on_bill") & (F.col("by_request") < F.col("request_id"))
    settled = (no_effect.unionByName(asks.select(*no_effect.columns)).join(cancelled, "gigid", "left")
               .select("request_id", "gigid", "outcome",
                       F.when(open_reason, F.lit("cancelled_gig")).otherwise(F.col("reason")).alias("reason")))
    outcomes = fixed.unionByName(settled)

    lineups = state.where("changed")
    act_gig = (t.act_gig.join(lineups.select("gigid").distinct(), "gigid", "left_anti")
               .unionByName(lineups.select(*t.act_gig.columns)))
    # Stored, these few gigs are known to be few, and the tickets need no shuffle to meet them.
    gone = stored(cancelled.select("gigid"), "cancelled-gigs")
    new = apply_gig_cancellations(t.with_(act_gig=act_gig), gone)
    dropped_gigs = asks.where(F.col("outcome") == "act_dropped").select("gigid").distinct()
    lineup_rows = gig_lineup(new.with_(act_gig=new.act_gig.join(dropped_gigs, "gigid", "left_semi")))
    return ActCancellation(new, outcomes, lineup_rows, customers_of(new, gone))
