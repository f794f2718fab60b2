"""What a change run altered, row by row, to hand on instead of whole tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.model import KEYS, Tables
from stagehand.operators.audits import row_key
from stagehand.sources.dump import dump_line

#: Rows of a table, old and new, that one task compares.
ROWS_PER_TASK = 1 << 18


def changed_rows(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """(table_name, row_key, change, line) for every key of one base table whose row differs.

    ``change`` is 'insert', 'delete' or 'update', and ``line`` the new row as a line of a text dump.  Both sides
    are grouped by key in one shuffle; copies of a row count once, and NULL equals NULL.

    In a table with ids, hardly two rows of a side share a key.  Its rows are therefore sorted once, after the shuffle,
    in as many tasks as they need, and not before it as well to combine copies.
    """
    def side(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*old.columns, F.lit(is_new).alias("_new"))

    row = F.struct(*old.columns)
    both = side(old, False).unionByName(side(new, True))
    if len(KEYS[name]) == 1:
        both = both.repartition(both.count() // ROWS_PER_TASK + 1, *KEYS[name])
    pairs = (both.groupBy(*KEYS[name])
             .agg(F.max(F.when(~F.col("_new"), row)).alias("before"), F.max(F.when(F.col("_new"), row)).alias("after"))
             .where(~F.col("before").eqNullSafe(F.col("after"))))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    rows = pairs.select(row_key(name).alias("row_key"), change.alias("change"), "after.*")
    line = F.when(F.col("change") != "delete", dump_line(rows.select(*old.columns)))
    return rows.select(F.lit(name).alias("table_name"), "row_key", "change", line.alias("line"))


def changes_between(old: Tables, new: Tables) -> DataFrame:
    """``changed_rows`` of all six base tables."""
    return reduce(DataFrame.unionByName, [changed_rows(name, df, getattr(new, name)) for name, df in old.items()])
