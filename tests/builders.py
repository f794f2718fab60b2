"""Small hand-built tables for tests.  All names, emails and values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from stagehand.model import BASE_SCHEMAS, CANCEL_REQUEST, GIG_PROPOSAL, PURCHASE_REQUEST, Tables


def ts(text: str) -> dt.datetime:
    """'2024-05-01 19:30' as a zoneless timestamp."""
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def tables(spark: SparkSession, act=(), venue=(), gig=(), act_gig=(), gig_ticket=(),
           ticket=()) -> Tables:
    rows = dict(act=act, venue=venue, gig=gig, act_gig=act_gig, gig_ticket=gig_ticket,
                ticket=ticket)
    return Tables(**{n: spark.createDataFrame(list(rows[n]), BASE_SCHEMAS[n])
                     for n in BASE_SCHEMAS})


def purchases(spark: SparkSession, rows):
    return spark.createDataFrame(list(rows), PURCHASE_REQUEST)


def cancellations(spark: SparkSession, rows):
    return spark.createDataFrame(list(rows), CANCEL_REQUEST)


def proposals(spark: SparkSession, rows):
    return spark.createDataFrame(list(rows), GIG_PROPOSAL)


def sets_of_gig(gigid: int, start: str, *spec: tuple[int, int, int], fee: int = 100):
    """act_gig rows for one gig: spec is (actid, minutes after start, duration)."""
    s = ts(start)
    return [(a, gigid, fee, s + dt.timedelta(minutes=off), dur) for a, off, dur in spec]


def rows(df, *order) -> list[tuple]:
    d = df.orderBy(*order) if order else df
    return [tuple(r) for r in d.collect()]
