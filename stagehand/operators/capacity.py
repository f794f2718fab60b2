"""Seats sold against venue capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.model import Tables


def tickets_per_gig(ticket: DataFrame) -> DataFrame:
    """(gigid, sold): ticket rows per gig, over all tiers and costs."""
    return ticket.groupBy("gigid").agg(F.count(F.lit(1)).alias("sold"))


def seats_remaining(t: Tables) -> DataFrame:
    """(gigid, capacity, sold, seats_left) for going-ahead gigs at known venues."""
    return (
        t.gig.where(F.col("gigstatus") == "G").select("gigid", "venueid")
        .join(t.venue.select("venueid", "capacity"), "venueid")
        .join(tickets_per_gig(t.ticket), "gigid", "left")
        .select("gigid", "capacity", F.coalesce("sold", F.lit(0)).alias("sold"))
        .withColumn("seats_left", F.col("capacity") - F.col("sold"))
    )


def sold_out_gigs(t: Tables) -> DataFrame:
    """(gigid, capacity, sold, oversold) for going-ahead gigs with no seat left."""
    return (seats_remaining(t).where(F.col("seats_left") <= 0)
            .select("gigid", "capacity", "sold",
                    (F.col("sold") - F.col("capacity")).alias("oversold")))
