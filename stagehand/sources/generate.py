"""Seeded test data sets of any size in the shape of the six base tables.

Every value is a hash of (seed, purpose, row id), so a data set depends only
on its parameters, never on partitioning or on which executor built it.  Gigs
start between 18:00 and 20:00 on a day in 2019-2026; each has one to four sets
of 20-80 minutes separated by gaps of 0-15 minutes; one adult tier at 40; and
up to ``max_tickets_per_gig`` tickets (never more than the venue holds) bought
by a small pool of customers.  About 5% of gigs are cancelled, with tickets
refunded to 0.  Like real data, the result may break scheduling rules (a gap
under 10 minutes, an act booked twice on one evening).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.functions import ordinal, plus_minutes
from stagehand.model import BASE_SCHEMAS, Tables

GENRES = ("rock", "pop", "jazz", "folk", "Music")
FIRST_DAY = "2019-01-01"
DAYS = 8 * 365
ADULT_PRICE = 40
#: Tickets that one task makes, and seats of a gig that are dealt to tasks together.
TICKETS_PER_TASK = 1_000_000
SEATS = 4096


def _h(seed: int, purpose: str, modulus: Column | int, *cols: Column) -> Column:
    m = F.lit(modulus) if isinstance(modulus, int) else modulus
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), *cols), m.cast("long"))


def _numbered(df: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values numbered 0.. in key order as ``_i`` (skew-safe ordinal)."""
    return ordinal(df.dropDuplicates([key]), key, (), "_i").withColumn("_i", F.col("_i") - 1)


def generate_acts(spark: SparkSession, n: int, seed: int) -> DataFrame:
    i = F.col("id")
    pick = (_h(seed, "genre", len(GENRES), i) + 1).cast("int")
    genre = F.element_at(F.array(*[F.lit(g) for g in GENRES]), pick)
    return spark.range(1, n + 1).select(
        i.alias("actid"), F.concat(F.lit("Act "), i.cast("string")).alias("actname"),
        genre.alias("genre"), (100 + _h(seed, "fee", 1901, i) * 10).alias("standardfee"))


def generate_venues(spark: SparkSession, n: int, seed: int) -> DataFrame:
    i = F.col("id")
    return spark.range(1, n + 1).select(
        i.alias("venueid"), F.concat(F.lit("Venue "), i.cast("string")).alias("venuename"),
        (100 + _h(seed, "hire", 901, i)).alias("hirecost"),
        (20 + _h(seed, "capacity", 481, i)).alias("capacity"))


def generate_dataset(spark: SparkSession, n_gigs: int, seed: int = 0,
                     acts: DataFrame | None = None, venues: DataFrame | None = None,
                     n_acts: int | None = None, n_venues: int | None = None,
                     customers: int | None = None, partitions: int | None = None) -> Tables:
    """A data set of ``n_gigs`` gigs with their sets, tiers and tickets.

    Acts and venues are taken from ``acts`` and ``venues`` when given (their
    counts ``n_acts`` / ``n_venues`` are then required), else generated: one
    act per two gigs and one venue per ten, at least one of each.  A gig sells
    any number of its venue's seats.  Tickets are held by ``customers`` people,
    by default as many as there are gigs, at least ten.
    """
    customers = customers or max(10, n_gigs)
    if acts is None:
        n_acts = max(1, n_gigs // 2)
        acts = generate_acts(spark, n_acts, seed)
    if venues is None:
        n_venues = max(1, n_gigs // 10)
        venues = generate_venues(spark, n_venues, seed)
    if not n_acts or not n_venues:
        raise ValueError("n_acts and n_venues must be given with acts and venues")
    act_pool = _numbered(acts.select("actid", "standardfee"), "actid")
    venue_pool = _numbered(venues.select("venueid", "capacity"), "venueid")

    g = F.col("gigid")
    base = spark.range(1, n_gigs + 1, numPartitions=partitions).select(F.col("id").alias("gigid"))
    start = plus_minutes(
        F.date_add(F.lit(FIRST_DAY).cast("date"), _h(seed, "day", DAYS, g).cast("int"))
        .cast("timestamp_ntz"), (18 * 60 + _h(seed, "slot", 5, g) * 30).cast("int"))
    gigs = (base.withColumn("_i", _h(seed, "venue", n_venues, g))
            .join(venue_pool, "_i")
            .select("gigid", "venueid", "capacity",
                    F.concat(F.lit("Gig "), g.cast("string")).alias("gigtitle"),
                    start.alias("gigdatetime"),
                    F.when(_h(seed, "status", 100, g) < 5, F.lit("C")).otherwise(F.lit("G"))
                    .alias("gigstatus")))

    pos = F.col("pos")
    slots = (gigs.select("gigid", "gigdatetime",
                         F.explode(F.sequence(F.lit(1), (1 + _h(seed, "sets", 4, g)).cast("int")))
                         .alias("pos"))
             .withColumn("duration", (20 + _h(seed, "duration", 61, g, pos)).cast("int"))
             .withColumn("_gap", F.when(pos > 1, _h(seed, "gap", 16, g, pos)).otherwise(F.lit(0)))
             .withColumn("_i", _h(seed, "act", n_acts, g, pos)))
    # A gig has at most four sets, so this window's partitions are tiny.
    before = Window.partitionBy("gigid").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    offset = (F.coalesce(F.sum("duration").over(before), F.lit(0))
              + F.sum("_gap").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    act_gig = (slots.withColumn("_offset", offset.cast("int"))
               .join(act_pool, "_i")
               .select("actid", "gigid", F.col("standardfee").alias("actgigfee"),
                       plus_minutes("gigdatetime", "_offset").alias("ontime"), "duration"))

    gig_ticket = gigs.select("gigid", F.lit("A").alias("pricetype"),
                             F.lit(ADULT_PRICE).cast("long").alias("price"))
    most = F.greatest(F.lit(0), F.col("capacity"))
    j = F.col("j")
    who = _h(seed, "customer", customers, g, j)
    # A few gigs make very many tickets, so ranges of seats are dealt out before their tickets are made.
    sold = gigs.select("gigid", "gigstatus", _h(seed, "sold", most + 1, g).alias("sold"))
    tasks = (sold.agg(F.sum("sold")).first()[0] or 0) // TICKETS_PER_TASK + 1
    seats = (sold.where("sold > 0")
             .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("sold"), F.lit(SEATS).cast("long"))).alias("first"))
             .repartition(tasks, "gigid", "first"))
    tickets = (seats.select("gigid", "gigstatus", F.explode(F.sequence(
        "first", F.least(F.col("first") + SEATS - 1, F.col("sold")))).alias("j"))
               .select(F.shiftleft(g, 32).bitwiseOR(j).alias("ticketid"), "gigid",
                       F.concat(F.lit("Customer "), who.cast("string")).alias("customername"),
                       F.concat(F.lit("customer"), who.cast("string"), F.lit("@example.com"))
                       .alias("customeremail"),
                       F.lit("A").alias("pricetype"),
                       F.when(F.col("gigstatus") == "C", F.lit(0)).otherwise(F.lit(ADULT_PRICE))
                       .cast("long").alias("cost")))

    def typed(name: str, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in BASE_SCHEMAS[name].fields])

    return Tables(act=typed("act", acts), venue=typed("venue", venues),
                  gig=typed("gig", gigs), act_gig=typed("act_gig", act_gig),
                  gig_ticket=typed("gig_ticket", gig_ticket), ticket=typed("ticket", tickets))
