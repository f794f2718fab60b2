"""Mix sources to target weights by pivotal rounding.

Each source has a target number of words, so each of its documents an expected number of copies, which
is seldom whole.  Pairs of documents of one source pass words between their fractions at random until
one of them is whole.  This keeps the source's expected words, and each document's chance.  Groups of
documents do so on their own; the one that each group has left goes on to the next level of a tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.common import saved

WORDS = r"[^\x20\x09-\x0D]+"
#: Documents that one group of the tree has on average, at least.
GROUP = 256


def _numbered(sources: DataFrame) -> DataFrame:
    """``sources`` with ``position``: 0 for the first source by code points; null comes last.

    Sources are ordered in ranges, and only the sizes of the ranges are carried forward.
    """
    parts = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.asc_nulls_last("source")
    ranged = saved(sources.repartitionByRange(parts, order).withColumn("part", F.spark_partition_id()), "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("part").agg(F.count("*").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy(order)
    return ranged.join(offsets, "part") \
        .withColumn("position", F.col("offset") + F.row_number().over(within) - 1).drop("part", "offset")


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``position`` and ``target``.

    The targets add up to ``share`` times all sizes and are in proportion to the weights, but no target is
    above ``limit`` times its source's size: what lies above is shared among the others.
    """
    sources = saved(_numbered(sources).withColumn("weight", F.get(
        F.array(*(F.lit(float(w)) for w in weights)), (F.col("position") % len(weights)).cast("int")))
        .withColumn("most", F.col("source_size") * limit), "weights")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, held = 0.0, -1
    while True:
        above = F.col("most") < level * F.col("weight")
        full, count, weight = sources.agg(F.sum(F.when(above, F.col("most"))), F.count_if(above),
                                          F.sum(F.when(~above, F.col("weight")))).first()
        if count == held or not weight:
            break
        level, held = (wanted - (full or 0)) / weight, count
    return sources.withColumn("target", F.least("most", F.col("weight") * level)).drop("weight", "most")


def _settled(documents: Column) -> Column:
    """Settle a group's documents (``size``, ``part``, ``row``) one after the other.

    Returns ``left``, the document whose fraction may still be one, and ``done``, the others' rows with
    ``more``: whether they get one copy more.  The chances are drawn from hashes of the rows.
    """
    def step(state: Column, x: Column) -> Column:
        a = state["left"]
        gain = F.least(a["size"] * (1 - a["part"]), x["size"] * x["part"])
        loss = F.least(a["size"] * a["part"], x["size"] * (1 - x["part"]))
        chance = F.pmod(F.xxhash64(a["row"], x["row"]), F.lit(1 << 40)) / float(1 << 40)
        gains = chance * (gain + loss) < loss
        moved = F.when(gains, gain).otherwise(-loss)
        a_done = F.when(gains, a["size"] * (1 - a["part"]) <= x["size"] * x["part"]) \
            .otherwise(a["size"] * a["part"] <= x["size"] * (1 - x["part"]))

        def with_part(d: Column, part: Column) -> Column:
            return F.struct(d["size"].alias("size"), part.alias("part"), d["row"].alias("row"))

        left = F.when(a_done, with_part(x, x["part"] - moved / x["size"])) \
            .otherwise(with_part(a, a["part"] + moved / a["size"]))
        done = F.struct(F.when(a_done, a["row"]).otherwise(x["row"]).alias("row"), (a_done == gains).alias("more"))
        return F.struct(left.alias("left"), F.concat(state["done"], F.array(done)).alias("done"))

    first = F.element_at(documents, 1)
    none = F.filter(F.array(F.struct(first["row"].alias("row"), F.lit(True).alias("more"))), lambda _: F.lit(False))
    return F.aggregate(F.slice(documents, 2, F.size(documents)), F.struct(first.alias("left"), none.alias("done")), step)


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: int = 2) -> DataFrame:
    """How many words a mix takes from each document.

    Sources in order of code points, null last, have the ``weights`` in turn; see ``source_targets``.
    Returns the id column, ``size`` (words of the text), ``source_size``, ``target`` (both the source's)
    and ``taken``: ``size`` times the number of copies, which is at most ``limit``.  A source's words differ
    from its target by at most half a document.  The result depends only on the rows, not on their order.

    Null and empty texts have no words, and a source without words has a target of 0.  Rows that are alike in id,
    source and size are each returned; together they get the copies that are due to all of them.  An
    empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORDS)), F.lit(0)).cast("long")
    rows = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"))
                 .groupBy("id", "source", "size").agg(F.count("*").alias("n")), "sizes")
    sources = saved(source_targets(
        rows.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.count("*").alias("documents")),
        weights, share, limit), "targets").withColumnRenamed("source", "its_source")

    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    due = F.col("n") * (copies - F.floor(copies))
    judged = rows.join(sources, F.col("source").eqNullSafe(F.col("its_source"))).select(
        "position", "documents", F.col("size").cast("double").alias("size"), (due - F.floor(due)).alias("part"),
        F.struct("id", "size", "n", F.floor(copies).alias("each"), F.floor(due).alias("extra"),
                 "source_size", "target").alias("row"))
    whole = (F.col("part") == 0) | (F.col("size") == 0)
    done = [judged.where(whole).select("row", F.lit(False).alias("more"))]

    # Equal in size, documents settle in about one step each, so the largest come first in a group.
    open_, width = judged.where(~whole), GROUP
    largest = sources.agg(F.max("documents")).first()[0] or 0
    order = F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), "row", "size", "part")))
    while True:
        groups = F.greatest(F.floor(F.col("documents") / width), F.lit(1))
        level = saved(open_.groupBy("position", "documents", F.pmod(F.xxhash64("row", F.lit(width)), groups).alias("group"))
                      .agg(order.alias("all"))
                      .select("position", "documents", _settled(F.transform(
                          "all", lambda d: F.struct(d["size"].alias("size"), d["part"].alias("part"), d["row"].alias("row"))))
                          .alias("state")).select("position", "documents", "state.*"), "settled")
        done.append(level.select(F.explode("done").alias("d")).select("d.*"))
        if largest < 2 * width:
            break
        open_, width = level.select("position", "documents", "left.*"), width * GROUP
    done.append(level.select("left.row", (F.col("left.part") >= 0.5).alias("more")))

    each = reduce(DataFrame.union, done).select("row.*", "more", F.explode(F.sequence(F.lit(1), "row.n")).alias("copy"))
    more = (F.col("copy") <= F.col("extra")) | ((F.col("copy") == F.col("extra") + 1) & F.col("more"))
    return each.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       (F.col("size") * (F.col("each") + more.cast("long"))).alias("taken"))
