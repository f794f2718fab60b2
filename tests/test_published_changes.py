"""Published changes turn the old tables into the new ones.  All rows are made up for the test."""

from pyspark.sql import functions as F

from stagehand import jobs
from stagehand.model import BASE_SCHEMAS
from stagehand.operators.audits import row_key
from stagehand.plans.changes import changed_rows, changes_between
from stagehand.session import checkpoint_root
from stagehand.sources.dump import dump_line
from stagehand.sources.tables import load_tables
from tests.builders import rows, sets_of_gig, tables


def test_each_kind_of_change(spark):
    before = tables(spark, act=[(1, "a", None, 5), (2, "b", None, 5), (2, "b", None, 5), (3, "c", "pop", 5)],
                    act_gig=sets_of_gig(7, "2024-05-01 19:00", (1, 0, 30), (2, 40, 30)))
    after = tables(spark, act=[(1, "a", None, 5), (1, "a", None, 5), (2, "b", None, 5), (3, "c", None, 5), (4, "d\te", None, 0)],
                   act_gig=sets_of_gig(7, "2024-05-01 19:00", (1, 0, 30), (2, 30, 30)))
    assert rows(changes_between(before, after), "table_name", "row_key", "change") == [
        ("act", "3", "update", "3\tc\t\\N\t5"), ("act", "4", "insert", "4\td\\te\t\\N\t0"),
        ("act_gig", "2|7|2024-05-01 19:30:00", "insert", "2\t7\t100\t2024-05-01 19:30:00\t30"),
        ("act_gig", "2|7|2024-05-01 19:40:00", "delete", None)]
    assert changes_between(after, after).count() == 0


def test_rows_with_ids_are_sorted_once_in_as_many_tasks_as_they_need(spark, monkeypatch):
    """Also rows without an id, and ids that several different rows share: the largest row of a side counts."""
    monkeypatch.setattr("stagehand.plans.changes.ROWS_PER_TASK", 2)
    before = tables(spark, act=[(1, "a", None, 5), (2, "b", None, 5), (2, "c", None, 5), (None, "x", None, 1)]).act
    after = tables(spark, act=[(1, "a", None, 5), (2, "b", None, 5), (None, "y", None, 1)]).act
    found = changed_rows("act", before, after)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and ", 4), REPARTITION_BY_NUM" in plan
    assert sorted(r.line for r in found.collect()) == ["2\tb\t\\N\t5", "\\N\ty\t\\N\t1"]
    assert changed_rows("act", before.limit(0), after.limit(0)).count() == 0


def test_applied_to_the_stored_tables_they_give_the_published_ones(spark, sf0001):
    changes = jobs.publish_changes(spark, sf0001)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"insert", "delete", "update"}
    assert changes.groupBy("table_name", "row_key").count().where("count > 1").count() == 0
    for name in BASE_SCHEMAS:
        old = getattr(load_tables(spark, sf0001), name)
        new = spark.read.schema(BASE_SCHEMAS[name]).parquet(f"{checkpoint_root(spark)}/publish_changes-*/published/{name}.parquet")
        mine = changes.where(F.col("table_name") == name)
        kept = old.withColumn("row_key", row_key(name)).join(mine.select("row_key"), "row_key", "left_anti")
        lines = kept.select(dump_line(old).alias("line")).distinct().unionByName(mine.where("line is not null").select("line"))
        want = new.select(dump_line(new).alias("line")).distinct()
        assert lines.exceptAll(want).count() == 0 == want.exceptAll(lines).count(), name
