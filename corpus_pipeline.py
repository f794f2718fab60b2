"""Prepare a table of documents for training: five stages, each on what the one before kept.

Languages are told and texts in none are dropped; repeated blocks of lines go; one document of
each group of near-duplicates stays; benchmark passages are cut out; what is left is packed into
training sequences of one language each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.llm import decontaminate, language_id, line_dedup, packing, simhash
from stagehand.llm.common import read_table, saved


def _measured(docs: DataFrame) -> DataFrame:
    """With ``n_chars`` as long as the text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or text; fill in languages that are missing.

    They stay null if no document has a language to learn from.
    """
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("row"), "text")
    known = F.nullif("lang_pred", F.lit(language_id.UNKNOWN))
    return language_id.identify_language(rows, language_id.train_profiles(docs), id_col="row") \
        .select(F.col("row").withField("lang", F.coalesce("row.lang", known)).alias("row")).select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut blocks of lines that earlier documents have; drop documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    return _measured(cleaned.where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
                     .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, once if its row is repeated."""
    keyed = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("version")))
    first = simhash.near_duplicates(keyed, id_col="__key").where("__key = component").select("__key").distinct()
    copies = Window.partitionBy("__key").orderBy("__key")
    return keyed.join(first.hint("merge"), "__key", "left_semi") \
        .withColumn("__copy", F.row_number().over(copies)).where("__copy = 1").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark's tests; drop documents that are mostly such passages."""
    tests = read_table(spark, sf_dir, "benchmark")
    return _measured(decontaminate.remove_test_passages(docs, tests))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, each in one language."""
    return packing.pack_documents(docs, packing.default_tokenizer(), group_col="lang")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
