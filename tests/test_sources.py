"""Loading, saving, export and JDBC read options."""

import tempfile

import pytest

from stagehand.model import BASE_SCHEMAS
from stagehand.operators.lineups import gig_lineup
from stagehand.sources.database import jdbc_options
from stagehand.sources.export import export_report, lineup_lines, write_lines
from stagehand.sources.tables import StoredTables, load_tables, read_table, write_tables
from tests.builders import rows, sets_of_gig, tables, ts
from tests.conftest import data_root


def test_save_and_load_keep_rows_and_types(spark):
    src = load_tables(spark, str(data_root() / "odd"))
    out = tempfile.mkdtemp(prefix="tables-") + "/t"
    write_tables(src, out)
    back = load_tables(spark, out)
    for name, df in src.items():
        got = getattr(back, name)
        assert got.schema == BASE_SCHEMAS[name]
        assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0


def test_mistyped_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    spark.createDataFrame([(1, "x")], "actid string, actname string").write.parquet(
        f"{folder}/act.parquet")
    with pytest.raises(ValueError):
        read_table(spark, folder, "act", BASE_SCHEMAS["act"])


def test_export_lines_in_lineup_order(spark):
    acts = [(1, "Smith, Jones & Co", None, 1), (2, "Solo", None, 1)]
    sets = (sets_of_gig(2, "2024-05-02 19:00", (2, 0, 30))
            + sets_of_gig(1, "2024-05-01 23:30", (2, 40, 30), (1, 0, 30)))
    t = tables(spark, acts, [(1, "Hall", 1, 1)], [(1, 1, "a", ts("2024-05-01 23:30"), "G"),
                                                  (2, 1, "b", ts("2024-05-02 19:00"), "G")], sets)
    lines = lineup_lines(gig_lineup(t))
    assert rows(lines, "line_no") == [(1, "1,Smith, Jones & Co,23:30,00:00"),
                                      (2, "1,Solo,00:10,00:40"), (3, "2,Solo,19:00,19:30")]
    out = tempfile.mkdtemp(prefix="export-") + "/lines"
    write_lines(lines, out)
    assert [r.value for r in spark.read.text(out).collect()] == [
        "1,Smith, Jones & Co,23:30,00:00", "1,Solo,00:10,00:40", "2,Solo,19:00,19:30"]


def test_jdbc_options_split_on_key_range():
    o = jdbc_options("jdbc:vendor://db/x", "ticket", "ticketid", 5, 5, 0, {"user": "u"})
    assert o["partitionColumn"] == "ticketid"
    assert (o["lowerBound"], o["upperBound"], o["numPartitions"]) == ("5", "6", "1")
    assert o["user"] == "u" and o["preferTimestampNTZ"] == "true"


def test_any_report_exports_in_order_with_empty_nulls(spark):
    report = spark.createDataFrame([(2, None, 7), (1, "b,c", None)], "a int, b string, c int")
    out = tempfile.mkdtemp(prefix="export-") + "/lines"
    lines = export_report(report.orderBy("a"), out)
    assert rows(lines, "line_no") == [(1, "1,b,c,"), (2, "2,,7")]
    assert [r.value for r in spark.read.text(out).collect()] == ["1,b,c,", "2,,7"]


def test_narrower_integers_are_mistyped_and_unused_tables_are_not_opened(spark):
    folder = tempfile.mkdtemp(prefix="partial-")
    spark.createDataFrame([(1, "a", "g", 5)], BASE_SCHEMAS["act"]).write.parquet(f"{folder}/act.parquet")
    spark.createDataFrame([(1, "A", 5)], "gigid int, pricetype string, price bigint") \
        .write.parquet(f"{folder}/gig_ticket.parquet")
    t = StoredTables(spark, folder)
    assert t.act.count() == 1
    with pytest.raises(ValueError):
        t.gig_ticket
