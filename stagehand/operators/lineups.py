"""Line-ups and time spans: who plays when, where gigs sit in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions import clock_text, max_before, minutes_between, set_end
from stagehand.model import Tables


def distinct_sets(t: Tables) -> DataFrame:
    """act_gig with repeated identical rows removed, plus each set's ``endtime``."""
    return t.act_gig.distinct().withColumn("endtime", set_end())


def going_ahead(t: Tables) -> DataFrame:
    """Ids of gigs whose status is exactly 'G'."""
    return t.gig.where(F.col("gigstatus") == "G").select("gigid")


def gig_lineup(t: Tables, gig_ids: DataFrame | None = None) -> DataFrame:
    """Every set of every gig (or of the gigs in ``gig_ids``) with the act's name and
    'HH:mm' start and finish.

    Ordered by gig, then the real start timestamp (a set at 23:30 precedes one
    at 00:10 the next day), then act.  Sets of unknown acts are left out; an
    unknown gig id gives no rows.
    """
    sets = t.act_gig.select("gigid", "actid", "ontime", "duration").distinct()
    if gig_ids is not None:
        sets = sets.join(gig_ids.select("gigid").distinct(), "gigid", "left_semi")
    return (
        sets.join(t.act.select("actid", "actname"), "actid")
        .orderBy("gigid", "ontime", "actid")
        .select("gigid", "actid", "actname",
                clock_text("ontime").alias("ontime"),
                clock_text(set_end()).alias("offtime"))
    )


def last_set_end(t: Tables) -> DataFrame:
    """(gigid, last_end): the latest set end of each gig that has sets (a partial aggregate)."""
    return t.act_gig.groupBy("gigid").agg(F.max(set_end()).alias("last_end"))


def gig_spans(t: Tables) -> DataFrame:
    """The time each gig occupies its venue: start to its last set end (start if no sets)."""
    return (
        t.gig.join(last_set_end(t), "gigid", "left")
        .select("gigid", "venueid", "gigstatus",
                F.col("gigdatetime").alias("starttime"),
                F.coalesce("last_end", "gigdatetime").alias("endtime"))
    )


def headline_acts(t: Tables) -> DataFrame:
    """(gigid, actid, actname) of every act whose set ends at its going-ahead gig's latest end.

    The latest end comes from a grouped maximum joined back on (gigid, end), not
    from a window, so a gig with a huge line-up never lands in one task.
    """
    sets = (t.act_gig.join(going_ahead(t), "gigid", "left_semi")
            .select("gigid", "actid", set_end().alias("endtime")))
    latest = sets.groupBy("gigid").agg(F.max("endtime").alias("endtime"))
    return (
        sets.join(latest, ["gigid", "endtime"], "left_semi")
        .select("gigid", "actid").distinct()
        .join(t.act.select("actid", "actname"), "actid")
        .select("gigid", "actid", "actname")
    )


def _month(ts: str) -> F.Column:
    return F.year(ts) * 12 + F.month(ts)


def act_schedule(t: Tables) -> DataFrame:
    """Each act's sets in going-ahead gigs in time order, with minutes since its previous set ended.

    Popular acts play many gigs, so the running "latest earlier end" is computed
    per (act, month) with the months before carried in from a grouped aggregate.
    """
    sets = (t.act_gig.join(going_ahead(t), "gigid", "left_semi")
            .select("actid", "gigid", "ontime", "duration").distinct()
            .withColumn("endtime", set_end()))
    ordered = max_before(sets, ["actid"], ["ontime", "gigid"], "endtime",
                         _month("ontime"), "prev_end")
    return ordered.select(
        "actid", "gigid", "ontime", "endtime",
        minutes_between("prev_end", "ontime").alias("minutes_since_previous"))


def venue_schedule(t: Tables) -> DataFrame:
    """Each venue's going-ahead gigs in time order, with minutes since the previous gig there ended."""
    spans = gig_spans(t).where(F.col("gigstatus") == "G").drop("gigstatus")
    ordered = max_before(spans, ["venueid"], ["starttime", "gigid"], "endtime",
                         _month("starttime"), "prev_end")
    return ordered.select(
        "venueid", "gigid", "starttime", "endtime",
        minutes_between("prev_end", "starttime").alias("minutes_since_previous"))
