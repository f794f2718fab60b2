"""Bulk-load data sets delivered as text dumps of tab-separated blocks.

A dump file holds blocks of the form::

    COPY act (actid, actname, genre, standardfee) FROM stdin;
    1<TAB>The Band<TAB>\\N<TAB>500
    \\.

The header names the table and its column order; rows are tab-separated,
``\\N`` is NULL, and backslash escapes stand for tab (``\\t``), newline
(``\\n``), carriage return (``\\r``) and backslash (``\\\\``).  A line that is
exactly ``\\.`` ends the block.  Blocks may come in any order and spread over
any number of files; several blocks may fill one table.

Files are read line by line, in as many splits as their size asks for, so a block may be far larger
than what one task holds.  Each run of lines in a split finds its own headers and block ends, and the header that is
open at its end is carried to the runs after it.  Lines are numbered, and each looks up its block by its number.
Nothing is checked against the rules while loading.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.model import BASE_SCHEMAS, Tables
from stagehand.session import new_work_dir, sql_setting, stored
from stagehand.sources.tables import load_tables, table_counts, write_tables

#: The line that ends a block.
BLOCK_END = "\\."
#: Lines of a split that are looked at together.
RUN = 1 << 16
_HEADER = r"^COPY\s+(?:\"?\w+\"?\.)?\"?(\w+)\"?\s*\(([^)]*)\)\s*FROM\s+stdin;?\s*$"


def _unescape(field: Column) -> Column:
    """Undo the dump's backslash escapes, left to right.

    Splitting on the escaped backslash first leaves pieces in which every
    backslash starts a one-character escape; those are replaced and the pieces
    joined with a plain backslash.
    """
    pieces = F.split(field, r"\\\\", -1)
    plain = F.transform(pieces, lambda p: F.replace(F.replace(F.replace(
        p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(field == F.lit("\\N"), F.lit(None)).otherwise(F.array_join(plain, "\\"))


def _open_headers(runs: DataFrame) -> DataFrame:
    """(file, start, run, open): the header of the block that a run of lines begins in, or NULL.

    ``runs`` has, for each run in a split of a file, whether it ``ended`` a block and ``header``: the first one
    after its last block end.
    """
    order = Window.partitionBy("file").orderBy("start", "run")
    since_end = Window.partitionBy("file", "ends").orderBy("start", "run")
    after = (runs.withColumn("ends", F.count_if("ended").over(order))
             .withColumn("after", F.first("header", ignorenulls=True).over(since_end)))
    return after.select("file", "start", "run", F.lag("after").over(order).alias("open"))


def _blocks(lines: DataFrame) -> DataFrame:
    """(run, after, upto, header): the lines of each run that stand in a block, after line ``after`` and up to ``upto``.

    Only headers and block ends are put in order, not the lines between them.  The last line of a run closes
    what is open there; the next run begins with the header carried to it.
    """
    keys = ["file", "start", "run"]
    marks = F.array_sort(F.collect_list(F.when(F.col("header").isNotNull() | F.col("ended"), F.struct("line", "header"))))
    runs = stored(lines.groupBy(*keys).agg(
        F.min("line").alias("first"), F.max("line").alias("last"), marks.alias("marks")), "dump_runs")

    # Whether each run ends a block, and the first header after its last block end.
    carried = _open_headers(runs.select(
        *keys, F.exists("marks", lambda m: m["header"].isNull()).alias("ended"),
        F.aggregate("marks", F.lit(None).cast("string"),
                    lambda held, m: F.when(m["header"].isNotNull(), F.coalesce(held, m["header"]))).alias("header")))

    last = F.array(F.struct(F.col("last").alias("line"), F.lit(None).cast("string").alias("header")))
    each = runs.join(carried, keys).select(*keys, "first", "open", F.posexplode(F.concat("marks", last)).alias("place", "mark"))
    before = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy(*keys, "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (each.withColumn("block", F.coalesce(F.count_if(F.col("mark.header").isNull()).over(before), F.lit(0)))
            .withColumn("after", F.coalesce(F.max("mark.line").over(before), F.col("first") - 1))
            .withColumn("header", F.coalesce(F.when(F.col("block") == 0, F.col("open")),
                                             F.first("mark.header", ignorenulls=True).over(in_block)))
            .where(F.col("header").isNotNull()).select("run", "after", F.col("mark.line").alias("upto"), "header"))


def dump_rows(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(table_name, columns, fields): one row per data line of every block, fields unescaped.

    ``columns`` is the block header's column list and ``fields`` the line's
    values in that order (NULL for ``\\N``).  Lines outside blocks are left out.  Within a block, a line is
    data even if it looks like a header.  The lines are kept with their numbers in a fresh folder, and the few blocks are
    joined to them by number, so that lines need no sorting.
    """
    line = F.monotonically_increasing_id()
    lines = stored(spark.read.option("lineSep", "\n").text(paths).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        line.alias("line"), F.call_function("div", line, F.lit(RUN)).alias("run"),
        F.when(F.col("value").rlike(_HEADER), F.col("value")).alias("header"),
        (F.rtrim("value") == BLOCK_END).alias("ended")), "dump_text")
    columns = F.split(F.trim(F.regexp_extract("header", _HEADER, 2)), r"\s*,\s*")
    blocks = stored(_blocks(lines).select("run", "after", "upto", F.regexp_extract("header", _HEADER, 1).alias("table_name"),
                                          columns.alias("columns")), "dump_blocks")
    inside = (F.col("line") > F.col("after")) & (F.col("line") <= F.col("upto"))
    data = lines.where(~F.col("ended") & (F.col("value") != "")).join(blocks, "run").where(inside)
    return data.select("table_name", "columns", F.transform(F.split("value", "\t", -1), _unescape).alias("fields"))


def read_copy_dump(spark: SparkSession, paths: str | list[str]) -> Tables:
    """The six base tables from dump files, typed as declared and in each header's column order.

    Columns are matched by name through a per-line map from the header, so
    blocks of one table may list its columns in different orders.  A column a
    header does not list is NULL.  The files are read once; the lines are kept by table in a
    fresh folder, from which each table is then read.
    """
    work = new_work_dir(spark, "dump_lines")
    rows = dump_rows(spark, paths).select("table_name", F.map_from_arrays("columns", "fields").alias("m"))
    # With a file open for each table, a task need not hold and sort its rows by table.
    with sql_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(len(BASE_SCHEMAS) + 1)):
        rows.where(F.col("table_name").isin(*BASE_SCHEMAS)).write.partitionBy("table_name").parquet(work)
    rows = spark.read.schema("m map<string,string>, table_name string").parquet(work)
    out = {}
    for name, schema in BASE_SCHEMAS.items():
        mine = rows.where(F.col("table_name") == name)
        out[name] = mine.select(*[F.col("m")[f.name].cast(f.dataType).alias(f.name)
                                  for f in schema.fields])
    return Tables(**out)


def dump_line(df: DataFrame) -> Column:
    """A row of ``df`` as one dump line: tab-separated, ``\\N`` for NULL, escapes applied."""
    def esc(c: str) -> Column:
        text = F.col(c).cast("string")
        escaped = F.replace(F.replace(F.replace(F.replace(
            text, F.lit("\\"), F.lit("\\\\")), F.lit("\t"), F.lit("\\t")),
            F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
        return F.coalesce(escaped, F.lit("\\N"))
    return F.concat_ws("\t", *[esc(c) for c in df.columns])


def dump_header(name: str, columns: list[str]) -> str:
    return f"COPY {name} ({', '.join(columns)}) FROM stdin;"


def convert_copy_dump(spark: SparkSession, paths: str | list[str], out: str,
                      fmt: str = "parquet") -> DataFrame:
    """Load dump files, write the six typed tables to the new folder ``out`` and return
    (table_name, row_count) counted from the written tables."""
    write_tables(read_copy_dump(spark, paths), out, fmt)
    return table_counts(load_tables(spark, out, fmt))


def write_copy_dump(lines: DataFrame, out: str, rows_per_block: int = 1_000_000) -> None:
    """Write (table_name, line) rows of the base tables as dump files in the new folder ``out``.

    Every block is whole in one file, with about ``rows_per_block`` rows.  The files' names follow
    the order in which the tables refer to each other, so loading them in that order never meets a
    row before its parent.
    """
    counts = {r["table_name"]: r["count"] for r in lines.groupBy("table_name").count().collect()}
    spark, blocks = lines.sparkSession, []
    for i, (name, schema) in enumerate(BASE_SCHEMAS.items()):
        n = counts.get(name, 0) // rows_per_block + 1
        each = spark.range(n).select(F.lit(i).alias("_table"), F.col("id").alias("_block"))
        for place, text in ((0, dump_header(name, schema.fieldNames())), (2, BLOCK_END)):
            blocks.append(each.select("*", F.lit(place).alias("_place"), F.lit(text).alias("value")))
        blocks.append(lines.where(F.col("table_name") == name).select(
            F.lit(i).alias("_table"), F.pmod(F.xxhash64("line"), F.lit(n)).alias("_block"), F.lit(1).alias("_place"),
            F.col("line").alias("value")))
    (reduce(DataFrame.unionByName, blocks).repartitionByRange("_table", "_block")
     .sortWithinPartitions("_table", "_block", "_place").select("value").write.text(out))
