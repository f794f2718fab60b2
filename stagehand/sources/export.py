"""Export a report as ordered, headerless comma-separated text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.session import ensure_checkpointing


def number_lines(ordered: DataFrame, line: F.Column) -> DataFrame:
    """(line_no, line) in the order of the already sorted ``ordered``, numbered from 1.

    The sorted rows are checkpointed first, which fixes the range partitions,
    then each row gets its partition and its position inside it; per-partition
    counts (one row per partition) become offsets.  No step puts all lines in
    one task.
    """
    ensure_checkpointing(ordered.sparkSession)
    fixed = ordered.select(line.alias("line")).checkpoint()
    tagged = fixed.select("line", F.spark_partition_id().alias("_part"),
                          F.monotonically_increasing_id().alias("_mono"))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_m0"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", "_m0", F.coalesce(F.sum("_n").over(before), F.lit(0))
                           .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_mono") - F.col("_m0") + 1).alias("line_no"), "line")
            .orderBy("line_no"))


def report_lines(report: DataFrame) -> DataFrame:
    """(line_no, line) for any report already in its order: every column as text joined by
    ',', NULL as an empty field, no quoting."""
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                              for c in report.columns])
    return number_lines(report, text)


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write an ordered report as headerless comma-separated lines to the new folder ``path``
    and return the numbered lines."""
    lines = report_lines(report)
    write_lines(lines, path)
    return lines


def lineup_lines(lineup: DataFrame) -> DataFrame:
    """gig_lineup rows as 'gigid,actname,ontime,offtime', no quoting, names as stored."""
    text = F.concat_ws(",", F.col("gigid").cast("string"), "actname", "ontime", "offtime")
    return number_lines(lineup, text)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files whose part order follows ``line_no``."""
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(path)
