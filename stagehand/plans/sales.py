"""Selling tickets for a batch of purchase requests, in request order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions import is_bad_text, ordinal
from stagehand.model import Tables
from stagehand.operators.capacity import tickets_per_gig
from stagehand.plans.ids import assign_ids_from, next_id_base
from stagehand.session import stored


def dedupe_purchase_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; repeated deliveries are identical, so any copy serves."""
    return requests.dropDuplicates(["request_id"])


def _requests_once(requests: DataFrame) -> DataFrame:
    """``dedupe_purchase_requests`` of a stored table in which few requests were delivered again.

    Picking one of several whole rows sorts them.  Here only ids are counted, and only rows whose id is repeated
    are sorted.
    """
    again = stored(requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 and request_id is not null")
                   .select("request_id"), "repeated-requests")
    once = requests.where("request_id is not null").join(again, "request_id", "left_anti")
    repeated = requests.join(again, "request_id", "left_semi").unionByName(requests.where("request_id is null"))
    return once.unionByName(dedupe_purchase_requests(repeated))


@dataclass(frozen=True)
class SaleResult:
    tables: Tables          # ticket holds the old tickets plus the accepted ones
    outcomes: DataFrame     # request_id, gigid, outcome, cost, ticketid
    new_tickets: DataFrame  # the accepted requests as ticket rows


def gig_seats(t: Tables) -> DataFrame:
    """(gigid, gigstatus, seats): capacity (0 at an unknown venue) less tickets held, not below 0."""
    return (
        t.gig.select("gigid", "venueid", "gigstatus")
        .join(t.venue.select("venueid", "capacity"), "venueid", "left")
        .join(tickets_per_gig(t.ticket), "gigid", "left")
        .select("gigid", "gigstatus",
                F.greatest(F.lit(0).cast("long"),
                           F.coalesce("capacity", F.lit(0)) - F.coalesce("sold", F.lit(0)))
                .alias("seats"))
    )


def tier_prices(gig_ticket: DataFrame) -> DataFrame:
    """(gigid, pricetype, price): one row per tier; repeated identical tier rows count once."""
    return gig_ticket.groupBy("gigid", "pricetype").agg(F.min("price").alias("price"))


def with_early_outcome(requests: DataFrame, seats: DataFrame, tiers: DataFrame) -> DataFrame:
    """``requests`` with seats, price and ``_early``: the outcome that needs no count of seats, or NULL."""
    j = (requests.join(seats, "gigid", "left")
         .join(tiers.withColumn("_tier", F.lit(True)), ["gigid", "pricetype"], "left"))
    bad = (is_bad_text("customername") | is_bad_text("customeremail")
           | F.col("pricetype").isNull() | (F.length("pricetype") != 1))
    early = (F.when(bad, F.lit("bad_input"))
             .when(F.col("gigid").isNull() | F.col("gigstatus").isNull(), F.lit("unknown_gig"))
             .when(F.col("gigstatus") != "G", F.lit("cancelled_gig"))
             .when(F.col("_tier").isNull(), F.lit("unknown_tier")))
    return j.withColumn("_early", early).select(
        "request_id", "gigid", "customername", "customeremail", "pricetype", "seats", "price", "_early")


def judge_purchases(requests: DataFrame, seats: DataFrame, tiers: DataFrame,
                    id_base: DataFrame) -> DataFrame:
    """Outcome, cost and new ticket id of each (already de-duplicated) purchase request.

    ``seats`` is (gigid, gigstatus, seats) with the seats still free, ``tiers``
    is ``tier_prices`` and ``id_base`` one row ``_base`` above which new ticket
    ids start.  The first failing check names the outcome: bad_input,
    unknown_gig, cancelled_gig, unknown_tier, sold_out; else accepted.  Seats go
    to the earliest requests that pass the other checks.  That position is
    counted per gig with ``ordinal``, which splits a popular gig's requests into id
    ranges, so one stadium gig drawing a large share of all requests is still
    spread over many tasks.  Returns the request columns plus outcome, cost and
    ticketid.

    The judged requests and the seat decisions are each read by several
    branches (counts per gig and id range, the join back, the two outcome kinds), so
    both are ``stored``: the request table is then scanned and de-duplicated once, not once per
    branch, and each branch reads only the columns it needs.  ``seats`` and ``tiers`` should be stored tables: Spark
    can split a very popular gig's requests over tasks only if the other side was not just
    aggregated by gig.
    """
    judged = stored(with_early_outcome(requests, seats, tiers), "judged-requests")
    rejected = judged.where(F.col("_early").isNotNull()).withColumn("outcome", F.col("_early"))
    candidates = ordinal(judged.where(F.col("_early").isNull()), "request_id", ["gigid"], "_pos")
    decided = stored(candidates.withColumn(
        "outcome", F.when(F.col("_pos") <= F.col("seats"), F.lit("accepted"))
        .otherwise(F.lit("sold_out"))).drop("seats", "_early", "_pos"), "seat-decisions")
    accepted = assign_ids_from(decided.where(F.col("outcome") == "accepted"), id_base, "ticketid")
    cols = ["request_id", "gigid", "customername", "customeremail", "pricetype"]
    sold = accepted.select(*cols, "outcome", F.col("price").alias("cost"), "ticketid")
    others = (rejected.select(*cols, "outcome")
              .unionByName(decided.where(F.col("outcome") == "sold_out").select(*cols, "outcome"))
              .withColumn("cost", F.lit(None).cast("long"))
              .withColumn("ticketid", F.lit(None).cast("long")))
    return sold.unionByName(others)


TICKET_COLUMNS = ("ticketid", "gigid", "customername", "customeremail", "pricetype", "cost")
OUTCOME_COLUMNS = ("request_id", "gigid", "outcome", "cost", "ticketid")


def sell_tickets(t: Tables, requests: DataFrame) -> SaleResult:
    """Judge each purchase request in request_id order and sell seats at list price.

    Repeated deliveries of a request count once.  Accepted requests get new
    ticket ids above max(10000, the largest id in use), ascending in request
    order, and are charged the tier's list price.
    """
    full = judge_purchases(_requests_once(requests), stored(gig_seats(t), "seats"),
                           stored(tier_prices(t.gig_ticket), "tiers"), next_id_base(t.ticket, "ticketid"))
    outcomes = full.select(*OUTCOME_COLUMNS)
    new_tickets = full.where(F.col("outcome") == "accepted").select(*TICKET_COLUMNS)
    return SaleResult(t.with_(ticket=t.ticket.unionByName(new_tickets)), outcomes, new_tickets)
