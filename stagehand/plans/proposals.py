"""Proposed new gigs: screening, clashes with stored gigs, and accepting a batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions import band_join, is_bad_text, minutes_between, plus_minutes, set_end
from stagehand.model import RULES, Rules, Tables
from stagehand.operators.audits import (
    DAY, curfew_of, interval_gaps, overlapping_sets, same_act_breaks,
)
from stagehand.operators.lineups import gig_spans, going_ahead
from stagehand.plans.ids import assign_ids
from stagehand.session import ensure_checkpointing


def distinct_proposals(proposals: DataFrame) -> DataFrame:
    return proposals.dropDuplicates(["request_id"])


def proposed_sets(proposals: DataFrame) -> DataFrame:
    """One row per listed set: request_id, actid, fee, ontime, duration, endtime."""
    return (proposals.select("request_id", F.explode("sets").alias("s"))
            .select("request_id", "s.actid", "s.fee", "s.ontime", "s.duration")
            .withColumn("endtime", set_end()))


def _flag(df: DataFrame, name: str) -> DataFrame:
    return df.select("request_id").distinct().withColumn(name, F.lit(True))


def screen_gig_proposals(t: Tables, proposals: DataFrame, rules: Rules = RULES) -> DataFrame:
    """(request_id, venueid, reason): the first failing check of a proposal on its own, else NULL.

    Checks its fields, that the venue and acts exist, then the line-up rules
    (the same rules as the audits, applied to the proposed sets).
    """
    p = distinct_proposals(proposals)
    venues = t.venue.groupBy("venuename").agg(F.min("venueid").alias("venueid"))
    sets = proposed_sets(p)
    null_field = (F.col("actid").isNull() | F.col("fee").isNull() | F.col("ontime").isNull()
                  | F.col("duration").isNull())
    bad_sets = _flag(p.select("request_id", F.explode("sets").alias("s"))
                     .where(F.col("s").isNull() | F.col("s.actid").isNull() | F.col("s.fee").isNull()
                            | F.col("s.ontime").isNull() | F.col("s.duration").isNull()), "_bad_set")
    good = sets.where(~null_field).withColumnRenamed("request_id", "gigid")
    known = t.act.select("actid", "genre").dropDuplicates(["actid"])
    unknown_act = _flag(good.join(known, "actid", "left_anti").withColumnRenamed("gigid", "request_id"),
                        "_unknown_act")
    length = _flag(good.where((F.col("duration") < rules.min_set) | (F.col("duration") > rules.max_set))
                   .withColumnRenamed("gigid", "request_id"), "_set_length")
    lineup = (good.groupBy("gigid").agg(F.min("ontime").alias("_first"), F.max("endtime").alias("_last"))
              .withColumnRenamed("gigid", "request_id"))
    distinct_sets = good.select("actid", "gigid", "ontime", "duration", "endtime").distinct()
    overlap = _flag(overlapping_sets(distinct_sets).withColumnRenamed("gigid", "request_id"), "_overlap")
    g = F.col("gap_minutes")
    gaps = _flag(interval_gaps(distinct_sets)
                 .where(((g > 0) & (g < rules.min_interval)) | (g > rules.max_interval))
                 .withColumnRenamed("gigid", "request_id"), "_interval")
    breaks = _flag(same_act_breaks(distinct_sets).withColumnRenamed("gigid", "request_id"),
                   "_same_act_break")
    loud = _flag(good.join(known.where(F.col("genre").isin(*rules.loud_genres)), "actid", "left_semi")
                 .withColumnRenamed("gigid", "request_id"), "_loud")
    fees = _flag(good.groupBy("gigid", "actid").agg(F.count_distinct("fee").alias("n"))
                 .where(F.col("n") > 1).withColumnRenamed("gigid", "request_id"), "_single_fee")

    j = p.join(venues, "venuename", "left")
    for f in (bad_sets, unknown_act, length, lineup, overlap, gaps, breaks, loud, fees):
        j = j.join(f, "request_id", "left")
    bad_input = (is_bad_text("venuename") | is_bad_text("gigtitle") | F.col("adult_price").isNull()
                 | (F.col("adult_price") < 0) | F.col("sets").isNull() | (F.size("sets") == 0)
                 | F.col("_bad_set").isNotNull())
    curfew = curfew_of(F.col("gigdatetime"), F.coalesce("_loud", F.lit(False)), rules)
    checks: list[tuple[str, Column]] = [
        ("bad_input", bad_input),
        ("unknown_venue", F.col("venueid").isNull()),
        ("unknown_act", F.col("_unknown_act").isNotNull()),
        ("start_window", F.hour("gigdatetime") < rules.earliest_start_hour),
        ("set_length", F.col("_set_length").isNotNull()),
        ("first_set", F.col("_first") != F.col("gigdatetime")),
        ("overlap", F.col("_overlap").isNotNull()),
        ("interval", F.col("_interval").isNotNull()),
        ("same_act_break", F.col("_same_act_break").isNotNull()),
        ("min_length", minutes_between("gigdatetime", "_last") < rules.min_gig_length),
        ("curfew", F.col("_last") > curfew),
        ("single_fee", F.col("_single_fee").isNotNull()),
    ]
    reason = reduce(lambda acc, c: acc.when(F.coalesce(c[1], F.lit(False)), F.lit(c[0])),
                    checks[1:], F.when(F.coalesce(checks[0][1], F.lit(False)), F.lit(checks[0][0])))
    return j.select("request_id", "venueid", reason.alias("reason"))


def near_pairs(left: DataFrame, right: DataFrame, key: str, pad: int,
               start: str = "start", end: str = "end") -> DataFrame:
    """Pairs with equal ``key`` whose intervals overlap or lie less than ``pad`` minutes apart.

    Columns of ``left`` get suffix ``_l`` and of ``right`` ``_r`` (``key`` is
    shared).  Two band joins cover "right starts at or after left starts" and
    "left starts strictly after right starts", so each pair appears once.
    """
    l = left.select(key, *[F.col(c).alias(c + "_l") for c in left.columns if c != key])
    r = right.select(key, *[F.col(c).alias(c + "_r") for c in right.columns if c != key])
    ls, le, rs, re = (F.col(start + "_l"), F.col(end + "_l"), F.col(start + "_r"), F.col(end + "_r"))
    a = band_join(l, r, [key], ls, plus_minutes(le, pad), rs, DAY).where(rs >= ls)
    b = band_join(r, l, [key], rs, plus_minutes(re, pad), ls, DAY).where(ls > rs)
    close = (rs < plus_minutes(le, pad)) & (ls < plus_minutes(re, pad))
    return a.unionByName(b).where(close)


def _set_conflicts(pairs: DataFrame, rules: Rules) -> Column:
    ls, le, rs, re = (F.col("ontime_l"), F.col("endtime_l"), F.col("ontime_r"), F.col("endtime_r"))
    overlap = (ls < re) & (rs < le)
    gap = F.when(rs >= le, minutes_between(le, rs)).when(ls >= re, minutes_between(re, ls))
    return (F.when(overlap, F.lit("act_double_booking"))
            .when((gap >= 0) & (gap < rules.travel), F.lit("act_travel")))


def _screened(proposals: DataFrame, screen: DataFrame) -> DataFrame:
    """Proposals that pass screening, with request_id, venueid, start and end (latest set end).

    Materialised with ``checkpoint()``: it is one row per proposal and feeds
    several band joins, which would otherwise each re-plan the whole screen.
    """
    ensure_checkpointing(proposals.sparkSession)
    ok = screen.where(F.col("reason").isNull()).select("request_id", "venueid")
    p = distinct_proposals(proposals).join(ok, "request_id")
    last = proposed_sets(p).groupBy("request_id").agg(F.max("endtime").alias("end"))
    return (p.join(last, "request_id")
            .select("request_id", "venueid", "gigdatetime", "sets",
                    F.col("gigdatetime").alias("start"), "end")
            .checkpoint())


def _conflicts_with_stored(t: Tables, screened: DataFrame, rules: Rules) -> DataFrame:
    stored = (gig_spans(t).where(F.col("gigstatus") == "G")
              .select("venueid", "gigid", F.col("starttime").alias("start"),
                      F.col("endtime").alias("end")))
    venue = (near_pairs(screened.select("venueid", "request_id", "start", "end"), stored,
                        "venueid", rules.turnaround)
             .select(F.col("request_id_l").alias("request_id"), F.col("gigid_r").alias("gigid"),
                     F.lit("venue_turnaround").alias("conflict")))
    p_sets = (proposed_sets(screened).select("actid", "request_id", "ontime", "endtime")
              .distinct())
    s_sets = (t.act_gig.join(going_ahead(t), "gigid", "left_semi")
              .select("actid", "gigid", "ontime", set_end().alias("endtime")).distinct())
    acts = near_pairs(p_sets, s_sets, "actid", rules.travel, "ontime", "endtime")
    act_rows = (acts.withColumn("conflict", _set_conflicts(acts, rules))
                .where(F.col("conflict").isNotNull())
                .select(F.col("request_id_l").alias("request_id"), F.col("gigid_r").alias("gigid"),
                        "conflict"))
    return venue.unionByName(act_rows).distinct()


def proposal_conflicts(t: Tables, proposals: DataFrame, rules: Rules = RULES) -> DataFrame:
    """(request_id, gigid, conflict) for screened proposals clashing with stored going-ahead
    gigs: 'venue_turnaround', 'act_double_booking' or 'act_travel'."""
    screen = screen_gig_proposals(t, proposals, rules)
    return _conflicts_with_stored(t, _screened(proposals, screen), rules)


def _clashing(cands: DataFrame, accepted: DataFrame, rules: Rules) -> DataFrame:
    """Request ids of candidates that clash with another, accepted proposal."""
    def spans(p: DataFrame) -> DataFrame:
        return p.select("venueid", "request_id", "start", "end")

    def sets(p: DataFrame) -> DataFrame:
        return proposed_sets(p).select("actid", "request_id", "ontime", "endtime").distinct()

    venue = near_pairs(spans(cands), spans(accepted), "venueid", rules.turnaround)
    acts = near_pairs(sets(cands), sets(accepted), "actid", rules.travel, "ontime", "endtime")
    both = venue.select("request_id_l", "request_id_r").unionByName(
        acts.where(_set_conflicts(acts, rules).isNotNull()).select("request_id_l", "request_id_r"))
    return both.where("request_id_l != request_id_r").select(F.col("request_id_l").alias("request_id")).distinct()


def _accepted_in_order(cands: DataFrame, rules: Rules) -> DataFrame:
    """Request ids of the proposals that clash with no accepted earlier one.

    Proposals can only clash if they share a venue or an act on one date.  In each round those
    that come first, of all undecided ones, at their venue and with all their acts are accepted, and
    what clashes with them is lost.  So undecided proposals are only ever paired with the few that were just
    accepted, never with each other.  Every round decides at least the smallest request id left.
    """
    places = F.concat(F.array(F.struct(F.lit("venue").alias("kind"), F.col("venueid").alias("id"))),
                      F.transform("sets", lambda s: F.struct(F.lit("act").alias("kind"), s["actid"].alias("id"))))
    claims = cands.select("request_id", F.to_date("start").alias("date"), F.explode(F.array_distinct(places)).alias("place"))
    accepted = claims.select("request_id").limit(0)
    undecided = cands
    while not undecided.isEmpty():
        open_claims = claims.join(undecided.select("request_id"), "request_id", "left_semi")
        firsts = open_claims.groupBy("date", "place").agg(F.min("request_id").alias("request_id"), F.lit(1).alias("first"))
        behind = (open_claims.join(firsts, ["date", "place", "request_id"], "left").where(F.col("first").isNull())
                  .select("request_id").distinct())
        new = undecided.join(behind, "request_id", "left_anti").checkpoint()
        accepted = accepted.unionByName(new.select("request_id"))
        left = undecided.join(new.select("request_id"), "request_id", "left_anti")
        undecided = left.join(_clashing(left, new, rules), "request_id", "left_anti").checkpoint()
    return accepted


@dataclass(frozen=True)
class GigCreation:
    tables: Tables
    outcomes: DataFrame   # request_id, outcome, venueid, gigid


def create_gigs(t: Tables, proposals: DataFrame, rules: Rules = RULES) -> GigCreation:
    """Accept or reject proposed gigs in request_id order and add the accepted ones.

    A proposal fails screening, or clashes with a stored going-ahead gig
    ('clash_stored'), or clashes with an accepted proposal of smaller
    request_id ('clash_batch').  Screened proposals start at 09:00 or later
    and end by 01:00, so with the 180- and 60-minute margins they can only
    clash with proposals of the same start date.  Clashes between candidates
    are settled in rounds over all dates at once.
    """
    ensure_checkpointing(proposals.sparkSession)
    p = distinct_proposals(proposals)
    screen = screen_gig_proposals(t, p, rules).checkpoint()
    screened = _screened(p, screen)
    stored = _conflicts_with_stored(t, screened, rules).select("request_id").distinct().checkpoint()
    cands = screened.join(stored, "request_id", "left_anti").checkpoint()
    accepted = assign_ids(cands.join(_accepted_in_order(cands, rules), "request_id", "left_semi")
                          .select("request_id", "venueid"), t.gig, "gigid", "gigid")
    outcome = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("_stored").isNotNull(), F.lit("clash_stored"))
               .when(F.col("gigid").isNull(), F.lit("clash_batch"))
               .otherwise(F.lit("accepted")))
    outcomes = (screen.join(stored.withColumn("_stored", F.lit(True)), "request_id", "left")
                .join(accepted.select("request_id", "gigid"), "request_id", "left")
                .select("request_id", outcome.alias("outcome"), "venueid", "gigid"))
    new = p.join(accepted, "request_id")
    gig = t.gig.unionByName(new.select("gigid", "venueid", "gigtitle", "gigdatetime",
                                       F.lit("G").alias("gigstatus")))
    act_gig = t.act_gig.unionByName(
        new.select("gigid", F.explode("sets").alias("s"))
        .select("s.actid", "gigid", F.col("s.fee").alias("actgigfee"), "s.ontime", "s.duration"))
    gig_ticket = t.gig_ticket.unionByName(
        new.select("gigid", F.lit("A").alias("pricetype"), F.col("adult_price").alias("price")))
    return GigCreation(t.with_(gig=gig, act_gig=act_gig, gig_ticket=gig_ticket), outcomes)
