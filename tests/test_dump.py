"""Dump parsing: escapes, NULLs, column order per header, several blocks per table."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stagehand.sources import dump
from stagehand.model import BASE_SCHEMAS
from stagehand.plans.maintenance import loadable_tables, publishable_lines
from stagehand.sources.dump import dump_header, dump_line, dump_rows, read_copy_dump, write_copy_dump
from stagehand.session import sql_setting
from stagehand.sources.tables import load_tables
from tests.builders import rows, sets_of_gig, tables, ts
from tests.conftest import data_root

# Made-up dump text for the test: escapes for tab, newline and backslash, a NULL genre,
# an empty block, and a second act block listing its columns in another order.
DUMP = (
    "COPY act (actid, actname, genre, standardfee) FROM stdin;\n"
    "1\tTab\\there\t\\N\t10\n"
    "2\tback\\\\slash\\\\\trock\t0\n"
    "\\.\n"
    "COPY venue (venueid, venuename, hirecost, capacity) FROM stdin;\n"
    "\\.\n"
    "COPY public.act (standardfee, actid, actname, genre) FROM stdin;\n"
    "5\t3\tline\\nbreak\tpop\n"
    "\\.\n"
    "COPY gig (gigid, venueid, gigtitle, gigdatetime, gigstatus) FROM stdin;\n"
    "7\t1\tA, B\t2024-05-01 19:30:00\tG\n"
    "\\.\n"
)


def test_parse_blocks(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    with open(f"{folder}/a.dump", "w") as f:
        f.write(DUMP)
    t = read_copy_dump(spark, folder)
    assert rows(t.act, "actid") == [(1, "Tab\there", None, 10), (2, "back\\slash\\", "rock", 0),
                                    (3, "line\nbreak", "pop", 5)]
    assert t.venue.count() == 0
    assert rows(t.gig) == [(7, 1, "A, B", ts("2024-05-01 19:30"), "G")]


def test_written_lines_parse_back(spark):
    t = tables(spark, act=[(1, "a\\t\tb", None, 3), (2, "\\N", "x\ny", 4), (3, "\\", "", 0)])
    lines = [r[0] for r in t.act.select(dump_line(t.act)).collect()]
    folder = tempfile.mkdtemp(prefix="dump-")
    with open(f"{folder}/b.dump", "w") as f:
        f.write(dump_header("act", t.act.columns) + "\n" + "\n".join(lines) + "\n\\.\n")
    back = read_copy_dump(spark, folder)
    assert rows(back.act, "actid") == rows(t.act, "actid")


def test_a_block_larger_than_a_split_loads_over_several_tasks(spark):
    """Also when data lines look like headers, and with text between the blocks."""
    header = "COPY venue (venueid, venuename, hirecost, capacity) FROM stdin;"
    big = [f"{header}\t{i}\t{i}" if i % 7 == 0 else f"band {i}\t{i}\trock" for i in range(3000)]
    text = ("SET x = 1;\nCOPY act (actname, actid, genre) FROM stdin;\n" + "\n".join(big) + "\n\\.\n-- a comment\n\n"
            + "".join(f"{header}\n{i}\tv\t1\t{i}\n\\.\n" for i in range(300))
            + "COPY act (actid, actname) FROM stdin;\n" + "".join(f"{i}\tlate\n" for i in range(3000, 4000)))
    folder = tempfile.mkdtemp(prefix="dump-")
    for name in ("a", "b"):
        with open(f"{folder}/{name}.dump", "w") as f:
            f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 50
        read = dump_rows(spark, folder).cache()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = [(r.table_name, tuple(r.columns), tuple(r.fields)) for r in read.collect()]
    want = [("act", ("actname", "actid", "genre"), tuple(line.split("\t"))) for line in big]
    want += [("venue", ("venueid", "venuename", "hirecost", "capacity"), (str(i), "v", "1", str(i))) for i in range(300)]
    want += [("act", ("actid", "actname"), (str(i), "late")) for i in range(3000, 4000)]
    assert sorted(got) == sorted(want * 2)


def test_published_rows_follow_their_parents(spark):
    long = "x" * 101
    t = tables(
        spark, act=[(1, "a", None, 5), (2, "b", None, -1), (1, "a", None, 5)],
        venue=[(1, "v", 1, 10), (2, "empty", 1, 0)],
        gig=[(1, 1, "fine", ts("2024-05-01 19:00"), "G"), (2, 2, "venue lost", ts("2024-05-01 19:00"), "G"),
             (3, 1, "early", ts("2024-05-01 08:59"), "G"), (4, 1, long, ts("2024-05-01 19:00"), "C")],
        act_gig=[*sets_of_gig(1, "2024-05-01 19:00", (1, 0, 15), (1, 20, 91), (2, 20, 30), (1, 0, 15)),
                 *sets_of_gig(2, "2024-05-01 19:00", (1, 0, 30))],
        gig_ticket=[(1, "A", 5), (1, "CC", 5), (2, "A", 5), (3, "A", 5)],
        ticket=[(1, 1, "c", "e", "A", 5), (2, 1, "c", "e", "C", 5), (3, 1, "c", "e", "CC", 5), (4, 2, "c", "e", "A", 5),
                (5, 1, "c", None, "A", 5)])
    kept = loadable_tables(t)
    assert {n: df.count() for n, df in kept.items()} == dict(act=1, venue=1, gig=1, act_gig=1, gig_ticket=1, ticket=1)
    assert rows(kept.ticket) == [(1, 1, "c", "e", "A", 5)]


def test_published_dump_loads_to_the_kept_rows(spark):
    t = load_tables(spark, str(data_root() / "odd"))
    out = tempfile.mkdtemp(prefix="dump-") + "/dump"
    write_copy_dump(publishable_lines(t), out, rows_per_block=100)
    back, kept = read_copy_dump(spark, out), loadable_tables(t)
    for name in BASE_SCHEMAS:
        got, want = getattr(back, name), getattr(kept, name)
        assert got.exceptAll(want).count() == 0 == want.exceptAll(got).count(), name
        assert want.count() > 0
    order, opened = list(BASE_SCHEMAS), []
    for f in sorted(Path(out).glob("part-*")):
        state = None
        for line in f.read_text().splitlines():
            if line == "\\.":
                state = None
            elif state is None:
                state = line.split()[1]
                opened.append(order.index(state))
        assert state is None  # every block is closed in its file
    assert opened == sorted(opened) and len(opened) > 20


def test_headers_are_carried_over_runs_of_lines(spark, tmp_path, monkeypatch):
    """A task looks at few lines together, however large its part of a file is."""
    monkeypatch.setattr(dump, "RUN", 3)
    lines = [dump_header("venue", ["venueid", "venuename", "hirecost", "capacity"]), *(f"{i}\tv\t1\t2" for i in range(10)), "\\.",
             "outside", "a block", dump_header("act", ["actname", "actid"]), *(f"a\t{i}" for i in range(5)), "\\.", "outside"]
    (tmp_path / "all.txt").write_text("\n".join(lines) + "\n")
    found = dump_rows(spark, str(tmp_path))
    assert ", run#" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.table_name, len(r.columns), int(r.fields[r.columns.index(f"{r.table_name}id")])) for r in found.collect()) \
        == [("act", 2, i) for i in range(5)] + [("venue", 4, i) for i in range(10)]


def test_lines_find_their_block_without_being_sorted(spark, tmp_path):
    """Lines stay where they were read; where there are too many blocks to hand out, each line still meets its own."""
    header = dump_header("act", ["actname", "actid"])
    # Made-up dump text for the test: an empty block, a blank line, a data line like a header, no end to the last block.
    (tmp_path / "all.txt").write_text("\n".join(["\\.", "outside", header, "\\.", header, "a\t1", "", header, "\\N\t2", "\\.", "b\t3",
                                                 header, "c\t4"]))
    found = dump_rows(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange hashpartitioning", "Sort ", "Window "))
    want = [("a", "1"), (None, "2"), ("c", "4"), (header,)]
    assert sorted(map(str, (tuple(r.fields) for r in found.collect()))) == sorted(map(str, want))
    with sql_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert sorted(dump_rows(spark, str(tmp_path)).collect(), key=str) == sorted(found.collect(), key=str)


def test_one_task_reads_the_ends_of_several_files(spark, tmp_path):
    """Each continues the block of its own file."""
    for name in ("act", "venue", "gig"):
        (tmp_path / name).write_text("\n".join([dump_header(name, [f"{name}id"]), *(f"{name}{i:06}" for i in range(1000))]))
    with sql_setting(spark, "spark.sql.files.openCostInBytes", "0"):
        parts = spark.read.text(str(tmp_path)).select(F.spark_partition_id().alias("part"), F.substring("value", 1, 3).alias("name"))
        assert parts.groupBy("part").agg(F.count_distinct("name").alias("n")).where("n > 1").count()
        found = dump_rows(spark, str(tmp_path)).collect()
    assert len(found) == 3000 and all(r.fields[0].startswith(r.table_name) for r in found)


def test_a_setting_returns_to_its_value(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), sql_setting(spark, name, "7"):
        assert spark.conf.get(name) == "7"
        raise ValueError
    assert spark.conf.get(name) == before
