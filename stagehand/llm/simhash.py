"""Find near-duplicate documents by 64-bit SimHash fingerprints and multi-index hashing.

A fingerprint is cut in two halves.  If two fingerprints differ in at most three bits, one half
differs in at most one.  So a table holds every fingerprint under each of its halves; a lookup
takes all values within one bit of a half and checks the whole distance of what it finds.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagehand.llm.common import map_batches, saved
from stagehand.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """SimHash over the XXH64 values of the text's word shingles, repeats included.

    A-Z are lower-cased.  A text of fewer words is one shingle; one without words gives zero.
    """
    import xxhash

    words = WORD.findall((text or "").encode("utf-8", "replace").lower().decode())
    n = max(1, len(words) - shingle + 1) if words else 0
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = words[start:min(n, start + (1 << 16)) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        h = np.array([xxhash.xxh64_intdigest(" ".join(g), seed) for g in grams], np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = 3) -> DataFrame:
    """The id column and ``bits``, the fingerprint as a signed long."""
    docs = docs.select(id_col, F.col(text_col).cast("string"))

    def make():
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            bits = [fingerprint(t, shingle) for t in batch.column(1).to_pylist()]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())],
                                              [id_col, "bits"])
        return run

    return map_batches(docs, make, StructType(docs.schema.fields[:1]).add("bits", "long"))


def _halves(bits: str | Column) -> Column:
    """Both 32-bit halves, told apart by bit 32."""
    high = F.shiftrightunsigned(bits, 32)
    return F.array(high, F.col(bits).bitwiseAND(0xFFFFFFFF) + (1 << 32))


def linked_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints that differ in ``max_bits`` bits or fewer.

    ``prints`` has each fingerprint once, in ``bits``.  Up to three bits can be asked for.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be between 0 and 3")
    near = F.array(F.lit(0).cast("long"), *(F.lit(1 << i) for i in range(32)))
    table = prints.select(F.col("bits").alias("b"), F.explode(_halves("bits")).alias("key"))
    ball = prints.select(F.col("bits").alias("a"), F.explode(_halves("bits")).alias("half")) \
        .select("a", F.explode(F.transform(near, lambda m: F.col("half").bitwiseXOR(m))).alias("key"))
    return (ball.join(table, "key").where("a < b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits; a group is
    everything that links reach.  Returns the id column, ``bits`` and ``component``: the smallest
    id in the group.  Equal fingerprints are looked up once, however many documents share them.
    Texts without words have fingerprint zero and are grouped like others.  Rows with the same id
    are each returned.  An empty table gives no rows.
    """
    found = saved(fingerprints(docs, id_col=id_col, text_col=text_col, shingle=shingle), "simhash")
    prints = found.groupBy("bits").agg(F.min(id_col).alias("least"))
    groups = connected_components(linked_fingerprints(prints.select("bits"), max_bits))
    prints = prints.join(groups, F.col("bits") == F.col("node"), "left") \
        .select("bits", "least", F.coalesce("component", "bits").alias("component"))
    # Stored, so that the join below has its own shuffle and can split a very large group.
    firsts = saved(prints.groupBy("component").agg(F.min("least").alias("first")), "groups")
    prints = prints.join(firsts, "component").select(F.col("bits").alias("b"), "first")
    return (found.join(prints, F.col("bits") == F.col("b"))
            .select(id_col, "bits", F.col("first").alias("component")))
