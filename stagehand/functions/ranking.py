"""Order-dependent values computed without funnelling a hot key into one task.

A plain ``row_number().over(Window.partitionBy(k).orderBy(o))`` sends every row
of key ``k`` to one task.  When one gig draws a third of all purchase requests,
or one act plays a large share of all sets, that task becomes the whole job.
The helpers here split each key into ranges of the order column ("buckets"),
do the cheap per-bucket summary with a partial aggregate, carry it forward
over the few buckets of a key, and then finish inside each bucket.  No window
partition ever holds more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.session import stored

DEFAULT_BUCKET_WIDTH = 1 << 16
# Buckets whose counts are carried forward in one task; ids of 63 bits make at most half as many spans.
DEFAULT_SPAN = 1 << 24


def ordinal(
    df: DataFrame,
    order_col: str,
    group_cols: Sequence[str] = (),
    name: str = "ordinal",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, by ``order_col``.

    ``order_col`` must be a non-negative integer column that is unique within a
    group (a request id, a key).  Rows are bucketed by ``order_col div
    bucket_width``; a bucket therefore holds at most ``bucket_width`` rows of a
    group however skewed the group is.  Per-bucket row counts (a partial
    aggregate) are turned into running offsets, joined back, and a ``row_number``
    inside each (group, bucket) adds the local position.  Sparse ids make many
    buckets, so offsets run within spans of ``span`` buckets, and over the spans.
    A group with at most ``bucket_width`` rows is not bucketed at all.
    """
    groups = list(group_cols)
    if not groups:
        return _bucketed_ordinal(df, order_col, groups, name, bucket_width, span)
    # At most one group for every ``bucket_width`` rows is large, so these are few.  Stored, they are counted once,
    # and where there are none, the rows are not read again to look for them.
    large = stored(df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
                   .where(F.col("_n") > bucket_width).select(*groups), "large-groups")
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(order_col))
    small = df.dropna(subset=groups)
    if large.isEmpty():
        return small.withColumn(name, position)
    large = F.broadcast(large)
    small = small.join(large, groups, "left_anti").withColumn(name, position)
    return small.unionByName(_bucketed_ordinal(df.join(large, groups, "left_semi"), order_col, groups, name, bucket_width, span))


def _bucketed_ordinal(df: DataFrame, order_col: str, groups: Sequence[str], name: str, bucket_width: int,
                      span: int) -> DataFrame:
    """``ordinal`` with every group split into buckets."""
    b = df.withColumn("_bucket", F.call_function("div", F.col(order_col), F.lit(bucket_width)))
    counts = b.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_span", F.call_function("div", F.col("_bucket"), F.lit(span)))

    def before(n: str, keys: Sequence[str], order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(n).over(earlier), F.lit(0))

    spans = counts.groupBy(*groups, "_span").agg(F.sum("_n").alias("_n")).select(
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)], F.col("_span").alias("_s"),
        before("_n", groups, "_span").alias("_earlier"))
    same = F.col("_span") == F.col("_s")
    for i, g in enumerate(groups):
        same = same & (F.col(g) == F.col(f"_group{i}"))
    offsets = counts.join(spans, same).select(
        *groups, "_bucket",
        (F.col("_earlier") + before("_n", [*groups, "_span"], "_bucket")).alias("_offset"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(order_col)
    return (
        b.join(offsets, [*groups, "_bucket"])
        .withColumn(name, F.col("_offset") + F.row_number().over(within))
        .drop("_bucket", "_offset")
    )


def max_before(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    value_col: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among the rows before each row of its key.

    Rows of a key are ordered by ``order_cols``.  ``bucket`` must be a
    non-decreasing function of that order (for example the month of a start
    time).  The maximum of every earlier bucket comes from a grouped aggregate
    and a running max over the key's buckets; the part inside the row's own
    bucket comes from a window over (key, bucket).  NULL for a key's first row.
    """
    keys = list(key_cols)
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *keys, "_bucket", F.max("_bmax").over(earlier_buckets).alias("_carried"))
    earlier_rows = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    return (
        b.join(carried, [*keys, "_bucket"])
        .withColumn(name, F.greatest(F.max(value_col).over(earlier_rows), F.col("_carried")))
        .drop("_bucket", "_carried")
    )


def previous_row(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``value_cols``: that value on the row just before,
    within the key, in ``order_cols`` order (NULL on the key's first row).

    Like ``lag``, but a key is split into buckets (``bucket`` must not decrease
    along the order).  The last row of every bucket comes from a grouped
    ``max_by``; a short window over the key's buckets hands it to the next
    bucket, whose first row takes it.
    """
    keys = list(key_cols)
    order = list(order_cols)
    vals = list(value_cols)
    b = df.withColumn("_bucket", bucket)
    last = b.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*vals), F.struct(*order)).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(w_b).alias("_carried"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    out = b.join(carried, [*keys, "_bucket"]).withColumn("_rn", F.row_number().over(w))
    for c in vals:
        out = out.withColumn(
            prefix + c,
            F.when(F.col("_rn") == 1, F.col("_carried")[c]).otherwise(F.lag(c).over(w)))
    return out.drop("_bucket", "_carried", "_rn")
