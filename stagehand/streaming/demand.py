"""Ticket demand per gig and hour, kept up to date as purchase requests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagehand.streaming.sales import completed_rollups, path_exists

HOUR = "requested_at - make_dt_interval(0, 0, minute(requested_at), extract(second from requested_at))"


_COUNTS = "gigid bigint, hour timestamp_ntz, requests bigint"


def _latest(spark: SparkSession, out: str, rollup: int | None, upto: int) -> DataFrame:
    """The counts after batch ``upto - 1``: the roll-up written after batch ``rollup`` (if any) and the
    changes since.  Counts only grow, so the largest one is the latest."""
    folders = [f"{out}/changes/batch_id={b}" for b in range(0 if rollup is None else rollup + 1, upto)]
    if rollup is not None:
        folders.append(f"{out}/rollup/batch_id={rollup}/counts")
    written = spark.read.schema(_COUNTS).parquet(*folders) if folders else spark.createDataFrame([], _COUNTS)
    return written.groupBy("gigid", "hour").agg(F.max("requests").alias("requests"))


def _keep(changed: DataFrame, batch: int, out: str, rollup_every: int) -> None:
    changed.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch}")
    if (batch + 1) % rollup_every == 0:
        previous = batch - rollup_every
        (_latest(changed.sparkSession, out, previous if previous >= 0 else None, batch + 1)
         .write.mode("overwrite").parquet(f"{out}/rollup/batch_id={batch}/counts"))


def demand_by_hour_stream(requests: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None, rollup_every: int = 64) -> StreamingQuery:
    """Start counting the streaming DataFrame ``requests`` per gig and hour.

    A request counts in the hour it was made, however late it arrives, and once, however often it
    is delivered.  So there is no watermark, and the stream's state holds every request id; on a
    large stream keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).  Each
    micro-batch writes the counts it changed to its own folder under ``out``, which a replay
    overwrites.  Every ``rollup_every`` batches all counts so far are written to one folder, so reading them
    opens few.  Restarting with the same folders resumes.
    """
    changed = (requests.select("request_id", "gigid", F.expr(HOUR).alias("hour"))
               .dropDuplicates(["request_id"])
               .groupBy("gigid", "hour").agg(F.count(F.lit(1)).alias("requests")))
    return (changed.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch: _keep(df, batch, out, rollup_every))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def demand_by_hour_live(spark: SparkSession, out: str) -> DataFrame:
    """(gigid, hour, requests) so far, from the last roll-up and the batches after it."""
    done = completed_rollups(spark, out, "counts")
    rollup = done[-1] if done else None
    upto = 0 if rollup is None else rollup + 1
    while path_exists(spark, f"{out}/changes/batch_id={upto}/_SUCCESS"):
        upto += 1
    return _latest(spark, out, rollup, upto)
