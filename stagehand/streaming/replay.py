"""Check the purchase stream against a batch sale of the same requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.model import Tables
from stagehand.session import sql_setting, stored
from stagehand.streaming.sales import purchase_stream, sell_tickets_stream

COMPARED = ("gigid", "outcome", "cost", "ticketid")


def stream_in_slices(t: Tables, requests: DataFrame, work: str, slices: int = 3) -> str:
    """Sell stored requests as a stream that gets them in ``slices`` deliveries, in id order.

    The stream stops after each delivery and resumes with the next, as one micro-batch.  All deliveries are
    written in one pass over the requests; each run of the stream is shown one more of them.
    Returns the folder holding its state.
    """
    spark = requests.sparkSession
    cuts = requests.agg(F.percentile_approx(
        "request_id", [i / slices for i in range(1, slices)])).first()[0] or []
    place = sum((F.when(F.col("request_id") > c, 1).otherwise(0) for c in cuts), F.lit(0))
    with sql_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(slices + 1)):
        requests.withColumn("slice", place).write.partitionBy("slice").parquet(f"{work}/requests")
    for i in range(slices):
        shown = ",".join(map(str, range(i + 1)))
        sell_tickets_stream(t, purchase_stream(spark, f"{work}/requests/slice={{{shown}}}"), f"{work}/state",
                            f"{work}/checkpoint").awaitTermination()
    return f"{work}/state"


def outcome_differences(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """(request_id, column_name, stream_value, batch_value) wherever two sales' outcomes differ.

    A request with different numbers of rows gives one difference, named ``rows``.  Both sales are first counted row by
    row, which needs no sorting; only requests whose counts differ are then compared column by column.
    """
    stream, batch = (df.select("request_id", *COMPARED) for df in (stream, batch))
    batch = stored(batch, "replay_batch")
    unequal = stored(
        stream.withColumn("n", F.lit(1)).unionByName(batch.withColumn("n", F.lit(-1)))
        .groupBy("request_id", *COMPARED).agg(F.sum("n").alias("n")).where("n != 0")
        .select("request_id").distinct(), "replay_unequal")
    stream, batch = (df.join(unequal, "request_id", "left_semi") for df in (stream, batch))

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("request_id").agg(F.struct(
            F.count(F.lit(1)).alias("rows"), F.min(F.struct(*COMPARED)).alias("row")).alias(name))

    def difference(column: str, s: F.Column, b: F.Column) -> F.Column:
        return F.when(~s.eqNullSafe(b), F.struct(
            F.lit(column).alias("column_name"), s.cast("string").alias("stream_value"),
            b.cast("string").alias("batch_value")))

    rows = [F.coalesce(F.col(f"{s}.rows"), F.lit(0)) for s in ("s", "b")]
    found = F.when(rows[0] != rows[1], F.array(difference("rows", *rows))).otherwise(F.array(
        *(difference(c, F.col(f"s.row.{c}"), F.col(f"b.row.{c}")) for c in COMPARED)))
    return (side(stream, "s").join(side(batch, "b"), "request_id", "full")
            .select("request_id", F.explode(F.filter(found, lambda d: d.isNotNull())).alias("d"))
            .select("request_id", "d.*"))
