"""Bucketed order helpers and band joins equal plain Python over random rows, with buckets
small enough that keys span many of them."""

import random

from pyspark.sql import functions as F

from stagehand.functions import band_join, max_before, ordinal, previous_row


def _rows(seed, n=300):
    rnd = random.Random(seed)
    # Key 0 is hot: it holds about a third of the rows.
    return [(i, 0 if rnd.random() < 0.34 else rnd.randrange(1, 6), rnd.randrange(0, 60),
             rnd.randrange(0, 1000)) for i in rnd.sample(range(10_000), n)]


def test_ordinal_across_buckets(spark):
    data = _rows(1)
    df = spark.createDataFrame(data, "id bigint, k bigint, t bigint, v bigint")
    got = {r.id: r.pos for r in ordinal(df, "id", ["k"], "pos", bucket_width=7).collect()}
    want = {}
    for k in {r[1] for r in data}:
        for pos, r in enumerate(sorted(x for x in data if x[1] == k), start=1):
            want[r[0]] = pos
    assert got == want


def test_ordinal_of_small_and_large_groups(spark):
    df = spark.createDataFrame([(i * 1000, i % 10 and 1) for i in range(100)] + [(5, 2), (1 << 40, 2)], "id bigint, k bigint")
    got = {(r.k, r.id): r.pos for r in ordinal(df, "id", ["k"], "pos", bucket_width=20).collect()}
    want = {}
    for k in (0, 1, 2):  # 10, 90 and 2 rows
        ids = sorted(r.id for r in df.collect() if r.k == k)
        want |= {(k, i): n for n, i in enumerate(ids, 1)}
    assert got == want


def test_ordinal_over_very_sparse_ids(spark):
    ids = [0, 5, 1 << 20, (1 << 20) + 1, 3 << 40, (1 << 62) + 7, (1 << 63) - 1]
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    # Spans of four buckets, so that no span sees more than its own ids.
    for width, span in ((1 << 16, 1 << 24), (3, 4)):
        got = ordinal(df, "id", name="pos", bucket_width=width, span=span).collect()
        assert {r.id: r.pos for r in got} == {i: n for n, i in enumerate(ids, 1)}


def test_max_before_and_previous_row_across_buckets(spark):
    data = _rows(2)
    df = spark.createDataFrame(data, "id bigint, k bigint, t bigint, v bigint")
    bucket = F.call_function("div", F.col("t"), F.lit(5))
    mb = {r.id: r.m for r in max_before(df, ["k"], ["t", "id"], "v", bucket, "m").collect()}
    pr = {r.id: (r.prev_v, r.prev_id)
          for r in previous_row(df, ["k"], ["t", "id"], ["v", "id"], bucket).collect()}
    for k in {r[1] for r in data}:
        ordered = sorted((x for x in data if x[1] == k), key=lambda x: (x[2], x[0]))
        best, prev = None, None
        for r in ordered:
            assert mb[r[0]] == best
            assert pr[r[0]] == ((prev[3], prev[0]) if prev else (None, None))
            best = r[3] if best is None else max(best, r[3])
            prev = r


def test_band_join_finds_each_pair_once(spark):
    rnd = random.Random(3)
    left = [(i, rnd.randrange(3), rnd.randrange(0, 500), rnd.randrange(0, 90)) for i in range(80)]
    right = [(j, rnd.randrange(3), rnd.randrange(0, 600)) for j in range(120)]
    lf = spark.createDataFrame(left, "lid bigint, k bigint, s bigint, w bigint").select(
        "lid", "k", F.timestamp_seconds(F.col("s") * 60).cast("timestamp_ntz").alias("ls"),
        F.timestamp_seconds((F.col("s") + F.col("w")) * 60).cast("timestamp_ntz").alias("le"))
    rf = spark.createDataFrame(right, "rid bigint, k bigint, p bigint").select(
        "rid", "k", F.timestamp_seconds(F.col("p") * 60).cast("timestamp_ntz").alias("rp"))
    pairs = band_join(lf, rf, ["k"], F.col("ls"), F.col("le"), F.col("rp"), 17)
    exact = pairs.where((F.col("rp") >= F.col("ls")) & (F.col("rp") < F.col("le")))
    got = sorted((r.lid, r.rid) for r in exact.collect())
    want = sorted((a, b) for a, ka, s, w in left for b, kb, p in right
                  if ka == kb and s <= p < s + w)
    assert got == want


def test_rows_are_not_searched_for_large_groups_that_do_not_exist(spark):
    """Rows without a group are left out either way."""
    df = spark.createDataFrame([(3, 1), (1, 1), (2, None), (5, 2)], "id bigint, k bigint")
    found = ordinal(df, "id", ["k"], "pos")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Union" not in plan
    assert {(r.k, r.id): r.pos for r in found.collect()} == {(1, 1): 1, (1, 3): 2, (2, 5): 1}
    assert {(r.k, r.id): r.pos for r in ordinal(df, "id", ["k"], "pos", bucket_width=1).collect()} \
        == {(1, 1): 1, (1, 3): 2, (2, 5): 1}
