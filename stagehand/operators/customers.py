"""Headliner sales and customer loyalty, refunds and contact lists."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.model import RULES, Tables
from stagehand.operators.lineups import headline_acts

NONE_LABEL = "[None]"
#: Tickets that one task brings into their buyers' compared form.
TICKETS_PER_TASK = 500_000


def _headlined_gigs(t: Tables) -> DataFrame:
    """Distinct (actname, gigid, year): gigs each headliner name headlines, with the gig's year."""
    return (
        headline_acts(t).select("actname", "gigid").distinct()
        .join(t.gig.select("gigid", F.year("gigdatetime").alias("year")), "gigid")
    )


def headline_sales_by_year(t: Tables) -> DataFrame:
    """(actname, year, tickets_sold) per headliner name and gig year, plus a 'Total' row per name.

    Tickets are counted per gig first (a partial aggregate, so a stadium gig's
    many tickets never meet the headliner rows one by one), then summed over
    the name's gigs.  Ordered by the name's total, name, year, 'Total' last.
    """
    sold = t.ticket.groupBy("gigid").agg(F.count(F.lit(1)).alias("n"))
    per_year = (_headlined_gigs(t).join(sold, "gigid")
                .groupBy("actname", "year").agg(F.sum("n").alias("tickets_sold")))
    totals = per_year.groupBy("actname").agg(F.sum("tickets_sold").alias("tickets_sold"))
    rows = (per_year.select("actname", F.col("year").cast("string").alias("year"), "tickets_sold")
            .unionByName(totals.select("actname", F.lit("Total").alias("year"), "tickets_sold")))
    return (
        rows.join(totals.withColumnRenamed("tickets_sold", "_total"), "actname")
        .orderBy("_total", "actname", F.col("year") == "Total", "year")
        .select("actname", "year", F.col("tickets_sold").cast("long").alias("tickets_sold"))
    )


def _with_none_rows(gigs: DataFrame, found: DataFrame) -> DataFrame:
    names = gigs.select("actname").distinct()
    missing = names.join(found.select("actname").distinct(), "actname", "left_anti").select(
        "actname", F.lit(NONE_LABEL).alias("customername"),
        F.lit(None).cast("long").alias("ticket_count"))
    return (found.unionByName(missing)
            .orderBy("actname", F.col("ticket_count").desc_nulls_last(), "customername"))


def _tickets_per_name_customer(t: Tables, gigs: DataFrame) -> DataFrame:
    per_gig = t.ticket.groupBy("gigid", "customername").agg(F.count(F.lit(1)).alias("n"))
    return (gigs.join(per_gig, "gigid")
            .groupBy("actname", "customername")
            .agg(F.sum("n").cast("long").alias("ticket_count"),
                 F.count_distinct("year").alias("years")))


def repeat_customers(t: Tables, min_tickets: int = RULES.min_repeat_tickets) -> DataFrame:
    """(actname, customername, ticket_count) for customers with at least ``min_tickets`` tickets
    to gigs the name headlines; a name with none gets one '[None]' row."""
    gigs = _headlined_gigs(t)
    found = (_tickets_per_name_customer(t, gigs).where(F.col("ticket_count") >= min_tickets)
             .select("actname", "customername", "ticket_count"))
    return _with_none_rows(gigs, found)


def every_year_customers(t: Tables) -> DataFrame:
    """Customers with a ticket in every calendar year the name headlined (years without
    sales count too); a name with none gets one '[None]' row."""
    gigs = _headlined_gigs(t)
    years = gigs.groupBy("actname").agg(F.count_distinct("year").alias("need"))
    found = (_tickets_per_name_customer(t, gigs).join(years, "actname")
             .where(F.col("years") == F.col("need"))
             .select("actname", "customername", "ticket_count"))
    return _with_none_rows(gigs, found)


def headliner_loyalty_by_year(t: Tables) -> DataFrame:
    """(actname, year, customername) for customers with a ticket to the name's gigs in that year
    and in the year before.

    Each year a customer came also counts as "the year before" of the next one, so one
    grouping finds both without joining the tickets to themselves.
    """
    came = (_headlined_gigs(t).join(t.ticket.select("gigid", "customername").distinct(), "gigid")
            .select("actname", "customername", F.explode(F.create_map(
                F.col("year"), F.lit(True), F.col("year") + 1, F.lit(False))).alias("year", "now")))
    return (came.groupBy("actname", "year", "customername")
            .agg(F.bool_or("now").alias("now"), F.bool_and("now").alias("only_now"))
            .where("now and not only_now").select("actname", "year", "customername"))


def _compared(column: str) -> F.Column:
    """Text in the form in which spellings are compared: lower case, composed characters (NFC),
    single spaces, none at the ends.  Spark has no function for composition."""
    def compared(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: " ".join(unicodedata.normalize("NFC", x.lower()).split()),
                         na_action="ignore")

    return F.pandas_udf(compared, "string")(column)


def customer_directory(t: Tables) -> DataFrame:
    """One row per ticket buyer, however name and email were spelled, with what they bought.

    Tickets are first summed per stored spelling and gig, so a text is brought into its
    compared form once for each of those and not for each ticket.  The number of tasks follows
    the number of tickets, so that a task's memory does not.
    """
    bought_by = ["customername", "customeremail", "gigid"]
    tasks = t.ticket.count() // TICKETS_PER_TASK + 1
    bought = t.ticket.select(*bought_by, "cost").repartition(tasks, *bought_by).groupBy(*bought_by).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("paid"))
    return (bought.withColumn("name_key", _compared("customername"))
            .withColumn("email_key", _compared("customeremail"))
            .groupBy("name_key", "email_key")
            .agg(F.min("customername").alias("customername"),
                 F.count_distinct(F.struct("customername", "customeremail")).alias("spellings"),
                 F.sum("n").alias("tickets"), F.count_distinct("gigid").alias("gigs"),
                 F.sum("paid").alias("amount_paid")))


def _cancelled_tickets(t: Tables) -> DataFrame:
    cancelled = t.gig.where(F.col("gigstatus") == "C").select("gigid")
    return t.ticket.join(cancelled, "gigid", "left_semi")


def affected_customers(t: Tables) -> DataFrame:
    """Distinct (gigid, customername, customeremail) holding tickets to cancelled gigs."""
    return (_cancelled_tickets(t).select("gigid", "customername", "customeremail").distinct()
            .orderBy("gigid", "customername", F.col("customeremail").asc_nulls_last()))


def customers_of(t: Tables, gigs: DataFrame) -> DataFrame:
    """Distinct ticket holders of the given gig ids, ordered by gig and name."""
    return (t.ticket.join(gigs.select("gigid").distinct(), "gigid", "left_semi")
            .select("gigid", "customername", "customeremail").distinct()
            .orderBy("gigid", "customername", F.col("customeremail").asc_nulls_last()))


def refund_amounts(t: Tables) -> DataFrame:
    """Per customer of a cancelled gig: their tickets and the cost still paid (to refund)."""
    return (_cancelled_tickets(t)
            .groupBy("gigid", "customername", "customeremail")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.coalesce(F.sum("cost"), F.lit(0)).cast("long").alias("still_paid")))
