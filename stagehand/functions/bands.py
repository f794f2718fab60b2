"""Band (interval) joins without a nested loop.

Spark has no range-join strategy: a join on ``actid`` alone with a time
condition compares every pair of an act's sets, which is quadratic in the
act's history and puts a popular act in one task.  Instead the time line is
cut into buckets.  Each left row is exploded to the buckets its window
``[start, end)`` touches; each right row goes to the single bucket of its
point.  The equi-join on (key, bucket) only meets rows that are near in time,
and because a right row sits in exactly one bucket, every (left, right) pair
meets at most once, so no de-duplication shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.columns import epoch_minutes


def _bucket_of(ts: Column, minutes: int) -> Column:
    return F.call_function("div", epoch_minutes(ts), F.lit(minutes))


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_start: Column,
    left_end: Column,
    right_point: Column,
    bucket_minutes: int,
) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose right point may fall in the left window.

    The result holds every pair with ``left_start <= right_point < left_end``
    (and possibly a few more from the same buckets), each once.  Callers apply
    their exact condition afterwards; it must imply the point lies in the
    window.  Column names of the two sides must already be distinct apart from
    ``keys``.  An empty or inverted window yields no rows.
    """
    lo = _bucket_of(left_start, bucket_minutes)
    hi = _bucket_of(plus_one_minute_before(left_end), bucket_minutes)
    buckets = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    l = left.withColumn("_band", F.explode(buckets))
    r = right.withColumn("_band", _bucket_of(right_point, bucket_minutes))
    return l.join(r, [*keys, "_band"]).drop("_band")


def plus_one_minute_before(ts: Column) -> Column:
    """The last whole minute inside a half-open window ending at ``ts``."""
    return F.timestamp_add("MINUTE", F.lit(-1), ts)
