"""Scalar column expressions.  All stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagehand.model import TEXT_LIMIT



def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plus_minutes(ts: str | Column, minutes: str | Column | int) -> Column:
    """Zoneless timestamp moved by a whole number of minutes."""
    m = F.lit(minutes) if isinstance(minutes, int) else _c(minutes)
    return F.timestamp_add("MINUTE", m, _c(ts))


def set_end(ontime: str = "ontime", duration: str = "duration") -> Column:
    """End of a set: its start plus its duration in minutes."""
    return plus_minutes(ontime, duration)


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Whole minutes from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MINUTE", _c(start), _c(end))


def epoch_minutes(ts: str | Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a zoneless timestamp, independent of the session zone."""
    return F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))


def clock_text(ts: str | Column) -> Column:
    """'HH:mm' of the stored wall time, built from fields so no zone shift can apply."""
    t = _c(ts)
    return F.concat(F.lpad(F.hour(t).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.minute(t).cast("string"), 2, "0"))


def is_blank(c: str | Column) -> Column:
    """True for NULL or text with no character above U+0020 (tabs and spaces only)."""
    t = _c(c)
    return t.isNull() | ~t.rlike("[^\\x00-\\x20]")


def is_bad_text(c: str | Column, limit: int = TEXT_LIMIT) -> Column:
    """Blank, or longer than ``limit`` code points."""
    return is_blank(c) | (F.length(_c(c)) > limit)


def key_text(*cols: str | Column) -> Column:
    """Key values as text joined by '|'; timestamps print as 'yyyy-MM-dd HH:mm:ss'."""
    return F.concat_ws("|", *[_c(c).cast("string") for c in cols])


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer floor of a / b for b > 0 (Spark's ``div`` truncates toward zero)."""
    return F.call_function("div", a - F.pmod(a, b), b)


def ceil_div(a: Column, b: Column) -> Column:
    """Exact integer ceiling of a / b for b > 0."""
    return F.call_function("div", a + F.pmod(-a, b), b)


def round_half_up_div(s: Column, n: Column) -> Column:
    """s / n rounded half up for n > 0, as floor((2s + n) / (2n)), without floating point."""
    return floor_div(s * 2 + n, n * 2)
