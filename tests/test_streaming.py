"""The purchase stream gives the batch sale's result whatever the micro-batch split,
across a restart and with requests delivered twice."""

import tempfile

from pyspark.sql import functions as F

from stagehand.plans.sales import sell_tickets
from stagehand.streaming import (
    demand_by_hour_live, demand_by_hour_stream, outcome_differences, purchase_outcome_counts_live, purchase_stream, seats_remaining_live, sell_tickets_stream,
    sold_out_alerts, stream_outcomes,
)
from stagehand.streaming.replay import stream_in_slices
from stagehand.streaming.sales import batches_near
from tests.builders import purchases, rows, tables, ts


def _setup(spark):
    t = tables(
        spark,
        venue=[(1, "Hall", 100, 3), (2, "Club", 50, 2)],
        gig=[(10, 1, "A", ts("2024-05-01 19:00"), "G"), (11, 2, "B", ts("2024-05-02 19:00"), "G"),
             (12, 1, "C", ts("2024-05-03 19:00"), "C"), (13, 9, "D", ts("2024-05-04 19:00"), "G")],
        gig_ticket=[(10, "A", 40), (11, "A", 25), (11, "C", 10), (12, "A", 40), (13, "A", 5)],
        ticket=[(500, 10, "Ann", "ann@x", "A", 40)],
    )
    at = ts("2024-04-01 10:00")
    reqs = [
        (1, 10, "Bo", "bo@x", "A", at), (2, 10, "Cy", "cy@x", "A", at),
        (3, 11, "Di", "di@x", "C", at), (4, 10, "Ed", "ed@x", "A", at),   # gig 10 sold out here
        (5, 12, "Fi", "fi@x", "A", at), (6, 11, " \t", "x@x", "A", at),
        (7, 11, "Gu", "gu@x", "Z", at), (8, 99, "Ha", "ha@x", "A", at),
        (9, 11, "Io", "io@x", "A", at), (10, 11, "Jo", "jo@x", "A", at),
        (11, 13, "Ka", "ka@x", "A", at), (12, None, "Li", "li@x", "A", at),
    ]
    return t, reqs


def _write_parts(spark, folder, reqs, cuts):
    """Write request rows as numbered files, one per slice, in request order."""
    bounds = [0, *cuts, len(reqs)]
    for i in range(len(bounds) - 1):
        part = reqs[bounds[i]:bounds[i + 1]]
        purchases(spark, part).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_stream_equals_batch_across_restart_and_redelivery(spark):
    t, reqs = _setup(spark)
    want = rows(sell_tickets(t, purchases(spark, reqs)).outcomes, "request_id")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src, out, ck = f"{work}/src", f"{work}/state", f"{work}/ck"
    # First run: three micro-batches, the last delivering request 2 again.
    _write_parts(spark, src, reqs[:6] + [reqs[1]], [2, 4])
    sell_tickets_stream(t, purchase_stream(spark, f"{src}/*", 1), out, ck,
                        rollup_every=2).awaitTermination()
    assert spark.read.parquet(f"{out}/batches").count() == 3
    # Restart on the same folders with the rest, and request 9 delivered twice.
    more = reqs[6:] + [reqs[8]]
    purchases(spark, more[:3]).coalesce(1).write.parquet(f"{src}/part100")
    purchases(spark, more[3:]).coalesce(1).write.parquet(f"{src}/part101")
    sell_tickets_stream(t, purchase_stream(spark, f"{src}/*", 1), out, ck,
                        rollup_every=2).awaitTermination()
    assert spark.read.parquet(f"{out}/batches").count() == 5
    # Roll-ups after batches 1 and 3 hold the batch rows of all batches up to them.
    assert spark.read.parquet(f"{out}/rollup/batch_id=3/batches").count() == 4
    got = rows(stream_outcomes(spark, out), "request_id")
    assert got == want
    # The live views read the roll-up after batch 3 plus batch 4.
    board = purchase_outcome_counts_live(spark, out)
    assert board.agg(F.sum("requests")).first()[0] == len(want)
    sold = {r.gigid: r.sold for r in seats_remaining_live(spark, out).collect()}
    assert sold == {10: 3, 11: 2}
    assert [r[2] for r in got[:4]] == ["accepted", "accepted", "accepted", "sold_out"]


def test_live_seats_counts_and_alerts(spark):
    t, reqs = _setup(spark)
    work = tempfile.mkdtemp(prefix="stream-test-")
    _write_parts(spark, f"{work}/src", reqs, [3, 7])
    sell_tickets_stream(t, purchase_stream(spark, f"{work}/src/*", 1), f"{work}/state",
                        f"{work}/ck").awaitTermination()
    seats = rows(seats_remaining_live(spark, f"{work}/state"), "gigid")
    # Gig 12 is cancelled and gig 13's venue is unknown, so neither is listed.
    assert seats == [(10, 3, 3, 0), (11, 2, 2, 0)]
    alerts = rows(sold_out_alerts(spark, f"{work}/state").select("gigid", "seats_left"), "gigid")
    assert alerts == [(10, 0), (11, 0)]
    counts = {(r[0], r[1]): (r[2], r[3])
              for r in purchase_outcome_counts_live(spark, f"{work}/state").collect()}
    assert counts[(10, "accepted")] == (2, 80)
    assert counts[(10, "sold_out")] == (1, 0)
    assert counts[(11, "accepted")] == (2, 35)
    assert counts[(None, "unknown_gig")] == (1, 0)
    assert counts[(13, "sold_out")] == (1, 0)   # unknown venue: no seats
    total = purchase_outcome_counts_live(spark, f"{work}/state").agg(F.sum("requests")).first()[0]
    assert total == len(reqs)


def test_an_old_request_leads_only_to_the_batches_around_it(spark):
    batches = spark.createDataFrame([(i, i * 1000, i * 1000 + 999) for i in range(50)],
                                    "batch_id int, min_request_id bigint, max_request_id bigint")
    reqs = spark.createDataFrame([(3_005,), (50_001,)], "request_id bigint")
    assert rows(batches_near(batches, reqs, 10)) == [(3,)]


def test_demand_counts_late_and_repeated_requests_once(spark):
    def request(i, gig, at):
        return (i, gig, " ", None, "A", ts(f"2024-04-01 {at}"))

    work = tempfile.mkdtemp(prefix="demand-test-")
    first = [request(1, 10, "10:00"), request(2, 10, "10:59"), request(3, None, "11:00")]
    later = [request(2, 10, "10:59"), request(4, 10, "10:30"), request(5, 10, "12:00")]
    for i, part in enumerate((first, later)):
        purchases(spark, part).write.parquet(f"{work}/in/{i}")
        demand_by_hour_stream(purchase_stream(spark, f"{work}/in/*"), f"{work}/out",
                              f"{work}/checkpoint").awaitTermination()
    assert rows(demand_by_hour_live(spark, f"{work}/out"), "gigid", "hour") == [
        (None, ts("2024-04-01 11:00"), 1), (10, ts("2024-04-01 10:00"), 3),
        (10, ts("2024-04-01 12:00"), 1)]


def test_demand_is_merged_every_few_batches(spark):
    work = tempfile.mkdtemp(prefix="demand-test-")
    for i in range(5):
        day = ts(f"2024-04-0{1 + i % 2} 10:00")
        purchases(spark, [(10 * i + k, 7, " ", None, "A", day) for k in range(i + 1)]).write.parquet(f"{work}/in/{i}")
        demand_by_hour_stream(purchase_stream(spark, f"{work}/in/*"), f"{work}/out", f"{work}/checkpoint",
                              rollup_every=2).awaitTermination()
    counts = demand_by_hour_live(spark, f"{work}/out")
    assert rows(counts, "hour") == [(7, ts("2024-04-01 10:00"), 9), (7, ts("2024-04-02 10:00"), 6)]
    folders = {f.rsplit("/", 1)[0] for f in counts.inputFiles()}
    assert len(folders) <= 2


def test_differences_between_two_sales(spark):
    kind = "request_id bigint, gigid bigint, outcome string, cost bigint, ticketid bigint"
    a = [(1, 10, "accepted", 5, 7), (2, None, "unknown", None, None), (3, 10, "accepted", 5, 8), (4, 1, "x", 1, 1)]
    b = [(1, 10, "accepted", 5, 7), (2, None, "unknown", None, None), (3, 10, "sold_out", 5, None), (4, 1, "x", 1, 1),
         (4, 1, "x", 1, 1), (5, 1, "x", 1, 1)]
    got = outcome_differences(spark.createDataFrame(a, kind), spark.createDataFrame(b, kind))
    assert rows(got, "request_id", "column_name") == [
        (3, "outcome", "accepted", "sold_out"), (3, "ticketid", "8", None),
        (4, "rows", "1", "2"), (5, "rows", "0", "1")]


def test_requests_with_equal_outcomes_are_not_compared_by_column(spark):
    sale = spark.createDataFrame([(1, 10, "accepted", 5, 7), (2, None, "unknown_gig", None, None)],
                                 "request_id bigint, gigid bigint, outcome string, cost bigint, ticketid bigint")
    got = outcome_differences(sale, sale)
    assert got.isEmpty()
    assert got._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 2


def test_requests_are_read_once_to_be_delivered_in_slices(spark):
    """Each slice is a batch of its own, with higher ids; no requests, or too few for each slice, do no harm."""
    t = tables(spark, venue=[(1, "v", 1, 4)], gig=[(7, 1, "t", ts("2024-05-01 19:00"), "G")], gig_ticket=[(7, "A", 5)])
    at, read = ts("2024-04-01 10:00"), spark.sparkContext.accumulator(0)
    seen = F.udf(lambda name: read.add(1) or name).asNondeterministic()
    requests = purchases(spark, [(i, 7, "c", "e", "A", at) for i in (5, 1, 9, 2, 8, 3, 8)])
    work = tempfile.mkdtemp(prefix="slices-test-")
    state = stream_in_slices(t, requests.withColumn("customername", seen("customername")), f"{work}/all")
    assert read.value == 7
    batches = rows(spark.read.parquet(f"{state}/batches").select("batch_id", "min_request_id", "max_request_id"), "batch_id")
    assert [b for b, _, _ in batches] == [0, 1, 2] and all(a[2] < b[1] for a, b in zip(batches, batches[1:]))
    for some in (requests, requests.where("request_id = 5"), requests.where("request_id < 0")):
        state = stream_in_slices(t, some, f"{work}/{some.count()}")
        assert rows(stream_outcomes(spark, state), "request_id") == rows(sell_tickets(t, some).outcomes, "request_id")
