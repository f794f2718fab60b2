"""The generator: same parameters give the same data; ids are unique, references resolve,
sets follow the generator's timing, and no gig sells more than its venue holds."""

from pyspark.sql import functions as F

from stagehand.sources import generate
from stagehand.functions import set_end
from stagehand.operators.audits import audit_foreign_keys, audit_primary_keys
from stagehand.sources.generate import generate_dataset


def test_generated_data(spark):
    t = generate_dataset(spark, 200, seed=7)
    again = generate_dataset(spark, 200, seed=7, partitions=3)
    for name, df in t.items():
        assert df.exceptAll(getattr(again, name)).count() == 0
    assert t.gig.count() == 200
    assert audit_primary_keys(t).count() == 0
    assert audit_foreign_keys(t).count() == 0
    s = t.act_gig
    assert s.where((F.col("duration") < 20) | (F.col("duration") > 80)).count() == 0
    first = s.groupBy("gigid").agg(F.min("ontime").alias("first"))
    assert (t.gig.join(first, "gigid").where(F.col("first") != F.col("gigdatetime")).count()) == 0
    assert t.gig.where((F.hour("gigdatetime") < 18) | (F.hour("gigdatetime") > 20)).count() == 0
    sold = t.ticket.groupBy("gigid").count()
    over = (sold.join(t.gig, "gigid").join(t.venue, "venueid")
            .where(F.col("count") > F.col("capacity")))
    assert over.count() == 0
    ends = s.withColumn("e", set_end()).groupBy("gigid").agg(F.max("e").alias("e"))
    assert ends.count() == t.gig.count()


def test_generated_with_given_pools(spark):
    acts = generate_dataset(spark, 20, seed=1).act.limit(3)
    venues = generate_dataset(spark, 20, seed=1).venue
    t = generate_dataset(spark, 50, seed=2, acts=acts, venues=venues, n_acts=3, n_venues=2)
    assert t.act_gig.select("actid").distinct().join(acts, "actid", "left_anti").count() == 0
    assert t.gig.select("venueid").distinct().join(venues, "venueid", "left_anti").count() == 0


def test_more_tickets_make_more_tasks_and_the_same_rows(spark, monkeypatch):
    usual = generate.generate_dataset(spark, 40, seed=3).ticket
    monkeypatch.setattr(generate, "TICKETS_PER_TASK", 500)
    monkeypatch.setattr(generate, "SEATS", 7)
    dealt = generate.generate_dataset(spark, 40, seed=3).ticket
    assert dealt.rdd.getNumPartitions() == usual.count() // 500 + 1 > 3
    assert sorted(dealt.collect()) == sorted(usual.collect())
