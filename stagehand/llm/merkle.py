"""Fingerprint documents with Merkle trees over their sections and paragraphs.

Blank lines separate sections, line ends separate paragraphs, and a paragraph is hashed in parts of
up to eight words.  Every branch's hash covers the hashes below it, so equal roots mean equal
texts, and comparing branches from the top leads to the paragraphs that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.common import saved

#: Up to eight words with the white space around them; together the matches cover the paragraph.
PART = r"\s*+(?:\S++\s*+){1,8}|\s++"


def tree(text: str | Column) -> Column:
    """Sections, each an array of paragraphs, each an array of the hashes of its parts."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n", -1)
    return F.transform(sections, lambda s: F.transform(
        F.split(s, "\n", -1), lambda p: F.transform(F.regexp_extract_all(p, F.lit(PART), 0), lambda x: F.xxhash64(x))))


def branches(nodes: str | Column) -> Column:
    """For each section its ``hash`` and the hashes of its ``paragraphs``."""
    paragraphs = F.transform(nodes, lambda s: F.transform(s, lambda p: F.xxhash64(p)))
    return F.transform(paragraphs, lambda p: F.struct(F.xxhash64(p).alias("hash"), p.alias("paragraphs")))


def parts(nodes: str | Column) -> Column:
    """All hashes at the bottom of the tree, in order."""
    return F.flatten(F.flatten(nodes))


def fingerprint(nodes: str | Column) -> Column:
    """The root as 64 hex digits, then eight digits for each part."""
    sections = F.transform(branches(nodes), lambda s: F.hex(s["hash"]))
    root = F.sha2(F.array_join(sections, ","), 256)
    short = F.transform(parts(nodes), lambda h: F.substring(F.lpad(F.hex(h), 16, "0"), 9, 8))
    return F.concat(root, F.lit(":"), F.lower(F.array_join(short, "")))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Different parts that both trees have, as a share of the larger tree's; 1 if neither has any."""
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def changed_paragraphs(a: str | Column, b: str | Column) -> Column:
    """Section and paragraph numbers where two ``branches`` differ by place.

    Only sections with different hashes are looked into.
    """
    pairs = F.transform(F.arrays_zip(a.alias("a"), b.alias("b")), lambda x, i: F.struct(
        i.alias("section"), x["a"].alias("a"), x["b"].alias("b")))
    differ = F.filter(pairs, lambda x: ~x["a"]["hash"].eqNullSafe(x["b"]["hash"]))
    return F.flatten(F.transform(differ, lambda x: F.filter(
        F.transform(F.arrays_zip(F.coalesce(x["a"]["paragraphs"], F.array().cast("array<bigint>")).alias("a"),
                                 F.coalesce(x["b"]["paragraphs"], F.array().cast("array<bigint>")).alias("b")),
                    lambda p, i: F.when(~p["a"].eqNullSafe(p["b"]),
                                        F.struct(x["section"].alias("section"), i.alias("paragraph")))),
        lambda p: p.isNotNull())))


def fingerprint_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``fingerprint`` and ``branches`` of every text.

    Null texts count as empty.  Repeated rows are each returned; an empty table gives no rows.
    """
    nodes = docs.select(id_col, tree(F.col(text_col).cast("string")).alias("nodes"))
    return nodes.select(id_col, fingerprint("nodes").alias("fingerprint"),
                        branches("nodes").alias("branches"))


def with_neighbours(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` with the next key, the previous key and the previous row's ``value``, in a ring.

    Keys are unique.  They are ordered in ranges, and only the ends of each range are passed on.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(rows.select(F.col(key).alias("k"), F.col(value).alias("v"))
                   .repartitionByRange(n, "k").withColumn("part", F.spark_partition_id()), "order")
    ends = ranged.groupBy("part").agg(F.min("k").alias("least"), F.max("k").alias("most"),
                                      F.max_by("v", "k").alias("v"))
    ring, every = Window.orderBy("part"), Window.partitionBy()
    ends = ends.select(
        "part", F.coalesce(F.lead("least").over(ring), F.min("least").over(every)).alias("after"),
        F.coalesce(F.lag("most").over(ring), F.max("most").over(every)).alias("before"),
        F.coalesce(F.lag("v").over(ring), F.max_by("v", "most").over(every)).alias("before_v"))
    inside = Window.partitionBy("part").orderBy("k")
    return ranged.join(F.broadcast(ends), "part").select(
        F.col("k").alias(key), F.coalesce(F.lead("k").over(inside), "after").alias("next"),
        F.coalesce(F.lag("k").over(inside), "before").alias("previous"),
        F.coalesce(F.lag("v").over(inside), "before_v").alias("previous_value"))


def compare_with_edits(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints tell an edited text from another document.

    The edited text is the document with its last quarter replaced by as much of the beginning of
    the next document (by id; the first follows the last).  Returns the id column, ``n_chars``,
    ``edited_sha256``, both fingerprints, ``near_edited`` and ``near_next`` (likeness to the edited
    text's tree and to the next document's) and ``changed``, the first section and paragraph that
    differ.  Null texts count as empty.  A null id comes first, texts that share an id follow each
    other in a fixed order, and a row that is repeated as a whole is one document, returned each time.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("version")).alias("key"),
                       text.alias("text"))
    sizes = docs.select("key", F.length("text").alias("n")).distinct()
    order = with_neighbours(sizes, "key", "n")
    heads = docs.join(order, "key").select(
        F.col("previous").alias("key"), F.expr("substring(text, 1, previous_value div 4)").alias("head"),
        parts(tree("text")).alias("next_parts"))
    # One of each repeated row; this needs the shuffle of the join below and no other.
    heads = heads.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))).where("copy = 1")
    edited = F.concat(F.expr("substring(text, 1, length(text) - length(text) div 4)"), "head")
    both = docs.join(heads, "key").select(
        "key.id", F.length("text").cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        tree("text").alias("nodes"), tree(edited).alias("edited"), "next_parts")
    return both.select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256", fingerprint("nodes").alias("fingerprint"),
        fingerprint("edited").alias("edited_fingerprint"),
        likeness(parts("nodes"), parts("edited")).alias("near_edited"),
        likeness(parts("nodes"), "next_parts").alias("near_next"),
        F.get(changed_paragraphs(branches("nodes"), branches("edited")), 0).alias("changed"))
