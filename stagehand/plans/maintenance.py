"""Housekeeping over whole data sets: cascading deletes and quarantine of bad rows."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.model import BASE_SCHEMAS, KEYS, RULES, Rules, Tables
from stagehand.operators.audits import column_checks, row_key
from stagehand.sources.dump import dump_line


@dataclass(frozen=True)
class Deletion:
    tables: Tables
    counts: DataFrame   # table_name, rows_deleted


def cascade_delete(t: Tables, venues: DataFrame) -> Deletion:
    """Delete the given venues and everything that depends on them: their gigs and those
    gigs' sets, tiers and tickets.  No rule is re-checked."""
    return delete_with_dependants(t, "venue", venues)


# What deleting a row of each table removes besides: (child table, shared columns).
_CHILDREN = {
    "venue": [("gig", ["venueid"])],
    "gig": [("act_gig", ["gigid"]), ("gig_ticket", ["gigid"]), ("ticket", ["gigid"])],
    "act": [("act_gig", ["actid"])],
    "gig_ticket": [("ticket", ["gigid", "pricetype"])],
    "act_gig": [],
    "ticket": [],
}


def delete_with_dependants(t: Tables, table: str, keys: DataFrame) -> Deletion:
    """Delete the rows of ``table`` whose key columns match a row of ``keys``, and every row
    that depends on them: venue -> gigs -> sets, tiers, tickets; act -> sets; tier -> tickets.

    Each level is found with a semi join on the deleted keys and removed with
    an anti join.  A table is visited once, at the first level that reaches
    it: a later path (tickets of the tiers of deleted gigs) only leads to rows
    already removed, so every table is shuffled at most once.  Counts give the
    rows deleted per table (repeated rows each counted, 0 when none).  No rule
    is re-checked.
    """
    key_cols = {"venue": ["venueid"], "gig": ["gigid"], "act": ["actid"],
                "gig_ticket": ["gigid", "pricetype"], "act_gig": ["actid", "gigid", "ontime"],
                "ticket": ["ticketid"]}
    current = dict(t.items())
    gone: dict[str, DataFrame] = {}
    level = [(table, keys.select(*key_cols[table]).distinct())]
    while level:
        following: list[tuple[str, DataFrame]] = []
        reached = {name for name, _ in level} | set(gone)
        for name, k in level:
            cols = list(k.columns)
            removed = current[name].join(k, cols, "left_semi")
            gone[name] = removed
            current[name] = current[name].join(k, cols, "left_anti")
            for child, shared in _CHILDREN[name]:
                if child not in reached:
                    reached.add(child)
                    following.append((child, removed.select(*shared).distinct()))
        level = following
    counts = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows_deleted")).select(
            F.lit(name).alias("table_name"), "rows_deleted")
        for name, df in gone.items()])
    return Deletion(Tables(**current), counts)


def venues_without_capacity(t: Tables) -> DataFrame:
    """Venues that cannot hold anyone (capacity <= 0)."""
    return t.venue.where(F.col("capacity") <= 0).select("venueid")


# References between tables: child table -> [(child columns, parent table, parent columns)].
_REFERENCES = {
    "gig": [(["venueid"], "venue", ["venueid"])],
    "act_gig": [(["actid"], "act", ["actid"]), (["gigid"], "gig", ["gigid"])],
    "gig_ticket": [(["gigid"], "gig", ["gigid"])],
    "ticket": [(["gigid"], "gig", ["gigid"]), (["gigid", "pricetype"], "gig_ticket",
                                               ["gigid", "pricetype"])],
}


@dataclass(frozen=True)
class Quarantine:
    clean: Tables
    set_aside: dict[str, DataFrame]   # per table: row (all its columns), row_key, copy, reasons

    @property
    def rows(self) -> DataFrame:
        return quarantine_report(self.set_aside)


def quarantine_report(set_aside: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_key, copy, reason: one row for each reason of each row set aside."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), "row_key", "copy", F.explode("reasons").alias("reason"))
        for name, df in set_aside.items()])


COPY_CHUNK = 1 << 16


def quarantine_bad_rows(t: Tables, chunk: int = COPY_CHUNK) -> Quarantine:
    """Split each table into clean rows and rows set aside, with a reason per row.

    'column': the row breaks a declared column rule.  'duplicate': its key is
    held by other rows; when all rows of a key are identical copies, the first
    copy stays clean.  'missing_parent': a reference has no parent row.  A
    row's ``copy`` numbers the rows sharing its key, distinct rows in column
    order and identical copies one after another.  Nothing cascades: a clean
    child of a quarantined parent stays.

    Identical rows are first counted with a grouped aggregate, so the checks
    and reference joins run once per distinct row and a row repeated millions
    of times is one row with its count.  Copy numbers of set-aside copies are
    then generated in ranges of ``chunk``: the ranges are spread over tasks
    before each is expanded, so no task produces all copies of a hot row.
    """
    parents = dict(t.items())
    clean: dict[str, DataFrame] = {}
    set_aside: dict[str, DataFrame] = {}
    for name, df in t.items():
        key = list(KEYS[name])
        cols = df.columns
        d = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        by_key = Window.partitionBy(*key)
        before = by_key.orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
        d = (d.withColumn("_nkey", F.sum("_n").over(by_key))
             .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))))
        missing = F.lit(False)
        for i, (ccols, parent, pcols) in enumerate(_REFERENCES.get(name, [])):
            flag = f"_parent{i}"
            keys = (parents[parent].select(*[F.col(p).alias(c) for p, c in zip(pcols, ccols)])
                    .distinct().withColumn(flag, F.lit(True)))
            d = d.join(keys, ccols, "left")
            present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in ccols])
            missing = missing | (present & F.col(flag).isNull())
        bad_column = F.size(F.array_compact(F.array(*column_checks(name)))) > 0
        d = (d.withColumn("_bad", bad_column).withColumn("_missing", missing)
             # Different rows share the key: every copy of every one of them is set aside.
             .withColumn("_shared", F.col("_nkey") != F.col("_n")))
        clean[name] = d.where(~F.col("_bad") & ~F.col("_missing") & ~F.col("_shared")).select(*cols)
        # Copies set aside: all of them when a reason holds for the row, else copies 2.. of
        # a key made only of identical copies.
        whole = F.col("_bad") | F.col("_missing") | F.col("_shared")
        first = F.col("_offset") + F.when(whole, F.lit(1)).otherwise(F.lit(2))
        last = F.col("_offset") + F.col("_n")
        ranges = (d.where(first <= last)
                  .select(F.struct(*cols).alias("row"), row_key(name).alias("row_key"), "_bad", "_missing", "_shared",
                          first.alias("_first"), last.alias("_last"))
                  .withColumn("_chunk", F.explode(F.sequence(
                      F.call_function("div", "_first", F.lit(chunk)),
                      F.call_function("div", "_last", F.lit(chunk)))))
                  .repartition("row_key", "_chunk"))
        lo = F.greatest("_first", F.col("_chunk") * chunk)
        hi = F.least("_last", F.col("_chunk") * chunk + (chunk - 1))
        copies = ranges.withColumn("copy", F.explode(F.sequence(lo, hi)))
        reasons = F.array_compact(F.array(
            F.when(F.col("_bad"), F.lit("column")),
            F.when(F.col("_shared") | (F.col("copy") > 1), F.lit("duplicate")),
            F.when(F.col("_missing"), F.lit("missing_parent"))))
        set_aside[name] = copies.select("row", "row_key", F.col("copy").cast("long").alias("copy"),
                                        reasons.alias("reasons"))
    return Quarantine(Tables(**clean), set_aside)


def loadable_tables(t: Tables, rules: Rules = RULES) -> Tables:
    """The rows that a database with the declared column rules, keys and references accepts.

    Rows that break a column rule, last too long or too short, or start too early are left out, and so are all
    copies but one of identical rows.  Tables are taken in the order of their references, each keeping only
    rows whose parents were kept, so a lost gig takes its sets, tiers and tickets along.
    """
    allowed = {"gig": F.hour("gigdatetime") >= rules.earliest_start_hour,
               "act_gig": F.col("duration").between(rules.min_set, rules.max_set)}
    kept: dict[str, DataFrame] = {}
    for name in BASE_SCHEMAS:
        fine = F.size(F.array_compact(F.array(*column_checks(name)))) == 0
        rows = getattr(t, name).where(fine & allowed.get(name, F.lit(True))).distinct()
        for columns, parent, _ in _REFERENCES.get(name, []):
            rows = rows.join(kept[parent].select(*columns), columns, "left_semi")
        kept[name] = rows
    return Tables(**kept)


def publishable_lines(t: Tables, rules: Rules = RULES) -> DataFrame:
    """(table_name, line): every row of ``loadable_tables`` as its line in a text dump."""
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), dump_line(df).alias("line"))
                                          for name, df in loadable_tables(t, rules).items()])
