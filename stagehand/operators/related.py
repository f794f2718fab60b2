"""Which headliners share the most customers.

Most customers follow a small part of the headliner names, so their pairs of names can be listed and counted.
A customer of very many names, such as a reseller, would make a quadratic number of pairs.  The names of these
customers are compared in blocks instead: the product of two tables of zeros and ones (name by customer) counts
the customers that any two names share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.functions import ordinal
from stagehand.model import Tables
from stagehand.operators.lineups import headline_acts
from stagehand.session import stored

#: Names that one task compares with another block of names at a time.
BLOCK = 2048
#: Customers in one product of two blocks; their numbers fit a smallint.
CUSTOMERS = 4096


def _best(df: DataFrame, keys: list[str], order: list[Column], top: int, name: str = "rank") -> DataFrame:
    """``df`` with ``name``, the place within ``keys``, up to ``top``."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(name) <= top)


def _numbered(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with ``name``: the place of each row, from 0, by the integers of ``column``."""
    return ordinal(df, column, (), name).withColumn(name, F.col(name) - 1)


def _listed_pairs(fans: DataFrame) -> DataFrame:
    """(a, b, shared): how many customers any two names a < b have in common."""
    return (fans.groupBy("customername").agg(F.array_sort(F.collect_list("name")).alias("names"))
            .select("names", F.posexplode("names").alias("i", "a"))
            .select("a", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))


def _nearest(top: int, size: int):
    """A function that gives, of two blocks of ``size`` names, the ``top`` names of one that share most with each of the other."""
    def zeros_and_ones(held: pa.Table, block: int) -> np.ndarray:
        found = np.zeros((size, CUSTOMERS), np.float32)
        lists = held.filter(pc.equal(held["block"], block)).combine_chunks()
        if len(lists):
            customers = lists["customers"].combine_chunks()
            place = np.repeat(lists["place"].to_numpy() % size, customers.value_lengths().to_numpy())
            found[place, customers.flatten().to_numpy()] = 1
        return found

    def best(shared: np.ndarray, block: int, other: int) -> pa.Table:
        order = np.arange(size) - shared * size  # most customers first, then the earlier name
        near = np.argpartition(order, min(top, size) - 1, axis=1)[:, :top]
        counts = np.take_along_axis(shared, near, axis=1)
        row, at = np.nonzero(counts)
        return pa.table({"place": block * size + row, "other_place": other * size + near[row, at], "shared": counts[row, at]})

    def nearest(key: tuple, held: pa.Table, listed: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key)
        shared = np.zeros((size, size), np.int64)
        shared[listed["place"].to_numpy() % size, listed["other_place"].to_numpy() % size] = listed["shared"].to_numpy()
        if i == j:
            shared += shared.T
        for part in pc.unique(held["part"]):
            one = held.filter(pc.equal(held["part"], part))
            x = zeros_and_ones(one, i)
            shared += (x @ (x if i == j else zeros_and_ones(one, j)).T).astype(np.int64)
        if i == j:
            np.fill_diagonal(shared, 0)
            return best(shared, i, i)
        return pa.concat_tables([best(shared, i, j), best(shared.T, j, i)])

    return nearest


def _compared_in_blocks(fans: DataFrame, listed: DataFrame, top: int) -> DataFrame:
    """(a, b, shared), both ways: the names that can be among the ``top`` of a name.

    ``fans`` (name, number) has the customers of very many names, and ``listed`` is ``_listed_pairs`` of all others.
    """
    size = BLOCK
    held = stored(_numbered(fans.select("name").distinct(), "name", "place"), "related_names")
    blocks = -(-held.count() // size)

    def places(name: str, place: str) -> DataFrame:
        return held.select(F.col("name").alias(name), F.col("place").alias(place))

    block = F.call_function("div", F.col("place"), F.lit(size))
    lists = (fans.join(places("name", "place"), "name")
             .groupBy("place", F.call_function("div", F.col("number"), F.lit(CUSTOMERS)).alias("part"))
             .agg(F.collect_list((F.col("number") % CUSTOMERS).cast("smallint")).alias("customers"))
             .withColumn("block", block)
             .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
             .select(F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
                     "block", "place", "part", "customers"))
    pairs = listed.join(places("a", "place"), "a", "left").join(places("b", "other_place"), "b", "left")
    in_blocks = F.col("place").isNotNull() & F.col("other_place").isNotNull()
    both = pairs.where(in_blocks).select(
        block.alias("i"), F.call_function("div", F.col("other_place"), F.lit(size)).alias("j"), "place", "other_place", "shared")
    near = (lists.groupBy("i", "j").cogroup(both.groupBy("i", "j"))
            .applyInArrow(_nearest(top, size), "place long, other_place long, shared long")
            .join(places("a", "place"), "place").join(places("b", "other_place"), "other_place").select("a", "b", "shared"))
    return near.unionByName(_both_ways(pairs.where(~in_blocks).select("a", "b", "shared")))


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))


def related_headliners(t: Tables, top: int = 5, many: int | None = None) -> DataFrame:
    """(actname, rank, other_actname, shared_customers): the ``top`` other headliner names with whom each
    name shares the most customers, then by name.

    A customer is a name as stored who holds a ticket to a gig that the headliner heads.  Customers of more
    than ``many`` headliner names are compared in blocks; the result does not depend on ``many``.  By default it is
    one in 256 of the names, from where on listing a customer's pairs costs more than a column in the blocks.
    """
    bought = stored(headline_acts(t).select("actname", "gigid").distinct()
                    .join(t.ticket.select("gigid", "customername").where("customername is not null").distinct(), "gigid")
                    .select("actname", "customername").distinct(), "related_fans")
    # These numbers ascend with the names.
    names = stored(bought.select("actname").distinct().orderBy("actname")
                   .select(F.monotonically_increasing_id().alias("name"), "actname"), "related_headliners")
    many = max(1, names.count() // 256) if many is None else many
    fans = bought.join(names, "actname").select("name", "customername")
    resellers = stored(fans.groupBy("customername").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > many)
                       .select("customername", F.monotonically_increasing_id().alias("id")), "related_resellers")
    pairs = _listed_pairs(fans.join(resellers, "customername", "left_anti"))
    shared = _both_ways(pairs) if resellers.isEmpty() else _compared_in_blocks(
        fans.join(stored(_numbered(resellers, "id", "number"), "related_numbers"), "customername").select("name", "number"),
        pairs, top)
    return (_best(shared, ["a"], [F.desc("shared"), F.col("b")], top)
            .join(names.select(F.col("name").alias("a"), "actname"), "a")
            .join(names.select(F.col("name").alias("b"), F.col("actname").alias("other_actname")), "b")
            .select("actname", "rank", "other_actname", F.col("shared").alias("shared_customers")))
