"""Closing the gaps left by removed acts equals a plain Python model on random line-ups:
every remaining set moves earlier by the playing time of removed sets that started before it."""

import datetime as dt
import random

from stagehand.plans.cancellations import reschedule
from tests.builders import tables, ts


def _model(sets, removals):
    out = []
    for actid, gigid, fee, ontime, duration in sets:
        if (gigid, actid) in removals:
            continue
        shift = sum(d for a, g, _, o, d in sets
                    if g == gigid and (g, a) in removals and o < ontime)
        out.append((actid, gigid, fee, ontime - dt.timedelta(minutes=shift), duration))
    return sorted(set(out))


def test_reschedule_equals_model(spark):
    rnd = random.Random(21)
    sets, removals = [], set()
    for gigid in range(1, 41):
        start = ts("2024-05-01 18:00") + dt.timedelta(days=gigid)
        at = start
        acts = rnd.sample(range(1, 9), rnd.randrange(1, 6))
        for actid in acts + rnd.sample(acts, min(len(acts), rnd.randrange(0, 2))):
            duration = rnd.randrange(15, 91)
            sets.append((actid, gigid, 100, at, duration))
            at += dt.timedelta(minutes=duration + rnd.choice([0, 10, 20, 30, -5]))
        for actid in rnd.sample(acts, rnd.randrange(0, len(acts) + 1)):
            removals.add((gigid, actid))
    sets = sorted(set(sets))
    t = tables(spark, act_gig=sets)
    rem = spark.createDataFrame(sorted(removals), "gigid bigint, actid bigint")
    got = sorted(tuple(r) for r in reschedule(t.act_gig, rem)
                 .select("actid", "gigid", "actgigfee", "ontime", "duration").collect())
    assert got == _model(sets, removals)
