"""One entry point per corpus job: ``job(spark, path)`` reads the tables under ``path``.

Every job works on whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm import (collocations, decontaminate, hard_negatives, language_id, line_dedup, lm_score, merkle,
                           mixing, packing, personal_data, secrets, simhash, url_filter)
from stagehand.llm.common import read_table


def line_dedup_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents without the blocks of lines that an earlier document already has."""
    return line_dedup.remove_repeated_lines(read_table(spark, path, "documents")) \
        .select("doc_id", "text", "lines_removed")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, path, "documents")
    profiles = language_id.train_profiles(docs.where(~language_id.held_out("doc_id")))
    return language_id.identify_language(docs, profiles) \
        .select("doc_id", language_id.held_out("doc_id").alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, path, "documents"), packing.default_tokenizer())


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's SimHash fingerprint and the first document of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, path, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def contaminated_documents(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document lies in passages of benchmark tests, and in which tests."""
    found = decontaminate.find_test_passages(read_table(spark, path, "documents"),
                                             read_table(spark, path, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


#: Fixed rules for the pages: host, path and verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_pages(spark: SparkSession, path: str) -> DataFrame:
    """Whether each page's URL is allowed, by fixed rules or rules mined from what they decide."""
    return url_filter.judge_urls(read_table(spark, path, "pages"), URL_RULES)


def fingerprinted_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's Merkle fingerprint, and how it tells an edit from another document."""
    return merkle.compare_with_edits(read_table(spark, path, "documents"))


def documents_with_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Credentials in every document; each document is a repository, each source an owner."""
    found = secrets.find_secrets(read_table(spark, path, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "opaque")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, secrets.PATTERNS), F.sha2(span_list(known), 256).alias("base_sha256"),
        span_list("spans").alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"))


def span_list(spans) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scored_documents(spark: SparkSession, path: str) -> DataFrame:
    """How much more each document reads like good, harmless ones than like the whole corpus."""
    good = read_table(spark, path, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return lm_score.score_documents(read_table(spark, path, "documents"), good)


def documents_with_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    docs = read_table(spark, path, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    known = F.filter("spans", lambda s: s["by_pattern"])

    def count(kind: str):
        return F.size(F.filter(known, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(span_list(known), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def hard_negative_rows(spark: SparkSession, path: str) -> DataFrame:
    """For embedded anchors and their nearest rows of the same label, rows of other labels that score almost as high.

    Components count in whole 256ths.  Every seventh row's label is moved on by one, as wrongly labelled
    rows are what such a search often brings up.
    """
    rows = read_table(spark, path, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives.mine_hard_negatives(rows.where(finite).select(
        "vec_id", label.alias("label"), whole.alias("vector")))


def mixed_documents(spark: SparkSession, path: str) -> DataFrame:
    """How many words a training mix takes from each document, with sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_sources(read_table(spark, path, "documents"))


def phrases_by_language(spark: SparkSession, path: str) -> DataFrame:
    """The 2000 most closely bound phrases of two or three words in each language."""
    return collocations.mine_phrases(read_table(spark, path, "documents"))
