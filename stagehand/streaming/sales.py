"""Ticket sales for purchase requests that keep arriving, as a Structured Stream.

Requests are read with ``readStream`` and each micro-batch is judged with the
same code as the batch job (``judge_purchases``).  The state a batch needs
from earlier ones is kept as files under one output folder, one sub-folder
per micro-batch, so a batch that Spark replays after a failure overwrites
exactly its own output and nothing is sold or counted twice:

``base/``      seats per gig, tier prices and the id base, computed once
``outcomes/``  one row per request (``batch_id=N`` sub-folders)
``counts/``    requests and money per (gig, outcome) in the batch; the accepted
               count is the batch's seats sold per gig
``alerts/``    gigs whose last seat went in the batch
``batches/``   one row per batch: request id range, accepted count, largest ticket id
``rollup/``    every ``rollup_every`` batches, the counts and batch rows of all
               batches so far in one place

A batch reads only state of earlier batches (``batch_id < N``): the latest
roll-up and the few batch folders after it, named explicitly, so the work per
batch does not grow with the number of batches the stream has run.  Spark
numbers micro-batches 0, 1, 2, ... without gaps, and every batch writes its
folders, which is what lets a batch name them.
Seats sold in earlier batches count against capacity; repeated deliveries of
a request id, in the same or a later batch, keep their first outcome.
Requests are taken in ``request_id`` order within a batch and batches arrive
in that order, so the result equals ``sell_tickets`` over all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagehand.model import PURCHASE_REQUEST, Tables
from stagehand.operators.capacity import tickets_per_gig
from stagehand.plans.ids import next_id_base
from stagehand.plans.sales import (
    OUTCOME_COLUMNS, TICKET_COLUMNS, dedupe_purchase_requests, judge_purchases, tier_prices,
)


def purchase_stream(spark: SparkSession, source: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase requests read as a stream with their declared schema (nothing inferred).

    ``source`` is a folder (or glob) that receives request files in request_id
    order.  ``max_files_per_trigger`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(PURCHASE_REQUEST)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _prepare_base(t: Tables, out: str) -> None:
    """Seats per gig, tier prices and the id base from the stored tables, written once.

    A restart finds them complete (``_SUCCESS``) and reuses them, so the stored
    ticket table is scanned once per stream, not once per micro-batch.
    """
    spark = t.gig.sparkSession
    seats_path, tiers_path, id_path = f"{out}/base/seats", f"{out}/base/tiers", f"{out}/base/id"
    if not path_exists(spark, f"{seats_path}/_SUCCESS"):
        (t.gig.select("gigid", "venueid", "gigstatus")
         .join(t.venue.select("venueid", "capacity"), "venueid", "left")
         .join(tickets_per_gig(t.ticket), "gigid", "left")
         .select("gigid", "gigstatus", "capacity",
                 F.coalesce("sold", F.lit(0)).cast("long").alias("sold"))
         .write.mode("overwrite").parquet(seats_path))
    if not path_exists(spark, f"{tiers_path}/_SUCCESS"):
        tier_prices(t.gig_ticket).write.mode("overwrite").parquet(tiers_path)
    if not path_exists(spark, f"{id_path}/_SUCCESS"):
        next_id_base(t.ticket, "ticketid").write.mode("overwrite").parquet(id_path)


def _parts(spark: SparkSession, out: str, name: str, ids: range) -> DataFrame | None:
    """The per-batch folders of ``name`` for the given batch ids, read without listing."""
    if not ids:
        return None
    return (spark.read.option("basePath", f"{out}/{name}")
            .parquet(*[f"{out}/{name}/batch_id={b}" for b in ids]))


_COUNT_COLUMNS = ("gigid", "outcome", "requests", "amount")
_BATCH_COLUMNS = ("batch_id", "min_request_id", "max_request_id", "requests", "accepted",
                  "max_ticketid")


def _state(spark: SparkSession, out: str, rollup: int | None, upto: int
           ) -> tuple[DataFrame | None, DataFrame | None]:
    """(batch rows, counts) of every batch before ``upto``: the roll-up written after batch
    ``rollup`` (if any) plus the per-batch folders after it."""
    first = 0 if rollup is None else rollup + 1
    batches = _parts(spark, out, "batches", range(first, upto))
    counts = _parts(spark, out, "counts", range(first, upto))
    batches = batches.select(F.col("batch_id").cast("int"), *_BATCH_COLUMNS[1:]) \
        if batches is not None else None
    counts = counts.select(*_COUNT_COLUMNS) if counts is not None else None
    if rollup is not None:
        rb = spark.read.parquet(f"{out}/rollup/batch_id={rollup}/batches")
        rc = spark.read.parquet(f"{out}/rollup/batch_id={rollup}/counts")
        batches = rb if batches is None else rb.unionByName(batches)
        counts = rc if counts is None else rc.unionByName(counts)
    return batches, counts


def _last_rollup_before(batch_id: int, every: int) -> int | None:
    r = (batch_id // every) * every - 1
    return r if r >= 0 else None


def batches_near(batches: DataFrame, reqs: DataFrame, width: int = 1 << 16) -> DataFrame:
    """Ids of the earlier batches that can hold one of these requests already.

    Request ids are compared in ranges of ``width``, so one very old id delivered again
    leads to the batches around it and not to all batches since.
    """
    ranges = reqs.select(F.call_function("div", F.col("request_id"), F.lit(width)).alias("r")).distinct()
    return batches.join(ranges, (F.col("max_request_id") >= F.col("r") * width)
                        & (F.col("min_request_id") < (F.col("r") + 1) * width), "left_semi") \
        .select("batch_id")


def process_batch(batch: DataFrame, batch_id: int, out: str, rollup_every: int = 64) -> None:
    """Judge one micro-batch of purchase requests against the state of earlier batches."""
    spark = batch.sparkSession
    reqs = dedupe_purchase_requests(batch.select(*PURCHASE_REQUEST.fieldNames()))
    seats = spark.read.parquet(f"{out}/base/seats")
    tiers = spark.read.parquet(f"{out}/base/tiers")
    id_base = spark.read.parquet(f"{out}/base/id")
    batches, counts = _state(spark, out, _last_rollup_before(batch_id, rollup_every), batch_id)
    if batches is not None:
        overlapping = [r.batch_id for r in batches_near(batches, reqs).collect()]
        if overlapping:
            done = spark.read.parquet(*[f"{out}/outcomes/batch_id={b}" for b in overlapping])
            reqs = reqs.join(done.select("request_id"), "request_id", "left_anti")
        seats = (seats.join(_sold(counts), "gigid", "left")
                 .withColumn("sold", F.col("sold") + F.coalesce("_streamed", F.lit(0)))
                 .drop("_streamed"))
        top = batches.agg(F.max("max_ticketid").alias("_top"))
        id_base = (id_base.crossJoin(top)
                   .select(F.greatest("_base", F.coalesce("_top", "_base")).alias("_base")))
    free = seats.select("gigid", "gigstatus",
                        F.greatest(F.lit(0).cast("long"),
                                   F.coalesce("capacity", F.lit(0)) - F.col("sold")).alias("seats"))
    judged = judge_purchases(reqs, free, tiers, id_base)
    part = f"batch_id={batch_id}"
    judged.write.mode("overwrite").parquet(f"{out}/outcomes/{part}")

    done_now = spark.read.parquet(f"{out}/outcomes/{part}")
    (done_now.groupBy("gigid", "outcome")
     .agg(F.count(F.lit(1)).alias("requests"),
          F.coalesce(F.sum(F.when(F.col("outcome") == "accepted", F.col("cost"))), F.lit(0))
          .cast("long").alias("amount"))
     .write.mode("overwrite").parquet(f"{out}/counts/{part}"))
    before = seats.select("gigid", "capacity", "sold").where(F.col("gigstatus") == "G")
    (_sold(spark.read.parquet(f"{out}/counts/{part}"))
     .join(before, "gigid")
     .where((F.col("sold") < F.col("capacity"))
            & (F.col("sold") + F.col("_streamed") >= F.col("capacity")))
     .select("gigid", "capacity", (F.col("sold") + F.col("_streamed")).alias("sold"),
             (F.col("capacity") - F.col("sold") - F.col("_streamed")).alias("seats_left"))
     .write.mode("overwrite").parquet(f"{out}/alerts/{part}"))
    (done_now.agg(F.min("request_id").alias("min_request_id"),
                  F.max("request_id").alias("max_request_id"),
                  F.count(F.lit(1)).alias("requests"),
                  F.count(F.col("ticketid")).alias("accepted"),
                  F.max("ticketid").alias("max_ticketid"))
     .write.mode("overwrite").parquet(f"{out}/batches/{part}"))
    if (batch_id + 1) % rollup_every == 0:
        previous = batch_id - rollup_every
        all_batches, all_counts = _state(spark, out, previous if previous >= 0 else None,
                                         batch_id + 1)
        (all_counts.groupBy("gigid", "outcome")
         .agg(F.sum("requests").cast("long").alias("requests"),
              F.sum("amount").cast("long").alias("amount"))
         .write.mode("overwrite").parquet(f"{out}/rollup/{part}/counts"))
        all_batches.write.mode("overwrite").parquet(f"{out}/rollup/{part}/batches")


def _sold(counts: DataFrame) -> DataFrame:
    """(gigid, _streamed): tickets sold per gig in the given per-batch counts."""
    return (counts.where(F.col("outcome") == "accepted")
            .groupBy("gigid").agg(F.sum("requests").alias("_streamed")))


def sell_tickets_stream(t: Tables, requests: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None, rollup_every: int = 64) -> StreamingQuery:
    """Start selling tickets for the streaming DataFrame ``requests``.

    ``out`` receives the state folders described above and ``checkpoint`` the
    stream's progress; both must be on storage every executor and the driver
    share.  Restarting with the same two folders resumes where the last run
    stopped.  ``trigger`` is passed to ``DataStreamWriter.trigger`` (default:
    process what is available, then stop).
    """
    _prepare_base(t, out)
    return (requests.writeStream
            .foreachBatch(lambda df, bid: process_batch(df, bid, out, rollup_every))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def _read_state(spark: SparkSession, out: str, name: str, empty_schema: str) -> DataFrame:
    path = f"{out}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], empty_schema)
    return spark.read.parquet(path)


def stream_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """(request_id, gigid, outcome, cost, ticketid) of every request the stream has judged."""
    return _read_state(spark, out, "outcomes",
                       "request_id bigint, gigid bigint, outcome string, cost bigint, "
                       "ticketid bigint").select(*OUTCOME_COLUMNS)


def stream_tickets(spark: SparkSession, out: str) -> DataFrame:
    """Tickets the stream has sold, as rows of the ticket table."""
    return (spark.read.parquet(f"{out}/outcomes").where(F.col("outcome") == "accepted")
            .select(*TICKET_COLUMNS))


def completed_rollups(spark: SparkSession, out: str, last: str) -> list[int]:
    """Batch ids after which a complete roll-up was written (one folder per roll-up).

    ``last`` is the table that a roll-up writes last.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{out}/rollup")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(root)
           if st.getPath().getName().startswith("batch_id=")]
    return sorted(i for i in ids if path_exists(spark, f"{out}/rollup/batch_id={i}/{last}/_SUCCESS"))


def _counts_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Counts of every batch so far: the latest complete roll-up plus the batches after it,
    found by probing their folders one by one (at most one roll-up interval of them)."""
    done = completed_rollups(spark, out, "batches")
    rollup = done[-1] if done else None
    upto = 0 if rollup is None else rollup + 1
    while path_exists(spark, f"{out}/batches/batch_id={upto}/_SUCCESS"):
        upto += 1
    _, counts = _state(spark, out, rollup, upto)
    if counts is None:
        return spark.createDataFrame([], "gigid bigint, outcome string, requests bigint, "
                                         "amount bigint")
    return counts


def seats_remaining_live(spark: SparkSession, out: str) -> DataFrame:
    """(gigid, capacity, sold, seats_left) for going-ahead gigs at known venues: stored
    tickets plus those the stream has sold so far."""
    sold = _sold(_counts_so_far(spark, out))
    return (spark.read.parquet(f"{out}/base/seats")
            .where((F.col("gigstatus") == "G") & F.col("capacity").isNotNull())
            .join(sold, "gigid", "left")
            .select("gigid", "capacity",
                    (F.col("sold") + F.coalesce("_streamed", F.lit(0))).cast("long").alias("sold"))
            .withColumn("seats_left", F.col("capacity") - F.col("sold")))


def sold_out_alerts(spark: SparkSession, out: str) -> DataFrame:
    """(batch_id, gigid, capacity, sold, seats_left) for each gig whose last seat went in a batch."""
    return _read_state(spark, out, "alerts",
                       "gigid bigint, capacity bigint, sold bigint, seats_left bigint, "
                       "batch_id int")


def purchase_outcome_counts_live(spark: SparkSession, out: str) -> DataFrame:
    """(gigid, outcome, requests, amount): running totals over all batches so far."""
    return (_counts_so_far(spark, out)
            .groupBy("gigid", "outcome")
            .agg(F.sum("requests").cast("long").alias("requests"),
                 F.sum("amount").cast("long").alias("amount")))


__all__ = [
    "purchase_stream", "sell_tickets_stream", "process_batch", "stream_outcomes",
    "stream_tickets", "seats_remaining_live", "sold_out_alerts", "purchase_outcome_counts_live",
]
