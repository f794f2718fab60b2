"""Judge URLs by fixed rules and, where none fits, by rules mined from judged URLs.

URLs are cut into tokens.  FP-growth finds token combinations that go with a verdict; those with
enough support and confidence are kept.  An inverted index from each rule's rarest token finds the
rules for a URL.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import saved

VERDICTS = ("allow", "block")


def host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(host: Column, path: Column) -> Column:
    """The host's labels, the host as a whole and the path's words; digits become ``0``."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("."), x))
    words = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "[^A-Za-z0]+"),
                        lambda x: F.concat(F.lit("/"), x))
    every = F.concat(labels, words, F.array(F.concat(F.lit("@"), host)))
    return F.array_distinct(F.filter(every, lambda x: F.length(x) > 1))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, or null.

    A rule is (host, path, verdict).  It fits its host and all subdomains if the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(judged: DataFrame, *, support: float = 0.005, confidence: float = 0.8,
               max_tokens: int = 3, max_urls: int = 200_000) -> DataFrame:
    """Rules ``antecedent, verdict, confidence, support, key`` from ``tokens, verdict`` rows.

    Mined from about ``max_urls`` rows, drawn at random with a fixed seed.  As each URL has few
    tokens, the least support bounds the number of rules.  ``key`` is the rarest token of a rule.
    """
    n = judged.count()
    chosen = judged if n <= max_urls else judged.where(F.rand(17) < max_urls / n)
    items = chosen.select(F.concat("tokens", F.array("verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    sets = saved(model.freqItemsets.select("items", "freq"), "itemsets")
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("token"), "freq")
    rules = model.associationRules.where(
        F.col("consequent")[0].isin(*VERDICTS) & (F.size("antecedent") <= max_tokens)
        & ~F.arrays_overlap("antecedent", F.array(*map(F.lit, VERDICTS))))
    keyed = (rules.select("antecedent", F.col("consequent")[0].alias("verdict"), "confidence", "support",
                          F.explode("antecedent").alias("token")).join(single, "token")
             .groupBy("antecedent", "verdict", "confidence", "support")
             .agg(F.min_by("token", F.struct("freq", "token")).alias("key")))
    return saved(keyed, "url-rules")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], *, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow", **mining) -> DataFrame:
    """The id column, ``host``, ``path``, ``rule`` (the fitting fixed rule) and ``verdict``.

    URLs that a fixed rule fits are the examples to learn from.  For the others, the mined rule of
    the highest confidence decides, then that of the highest support; without one, ``default``.
    Null URLs and those without ``://`` have an empty host and path.  Also returns ``mined``, the
    deciding tokens.  Each row is judged by its URL alone, so ids may be null or repeated; an empty table
    gives no rows.
    """
    url = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"))
    url = url.select("id", host("url").alias("host"), path("url").alias("path"))
    url = url.withColumn("fixed", fitting_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("tokens", tokens(F.col("host"), F.col("path")))
    mined = mine_rules(url.where("fixed is not null").select("tokens", "fixed.verdict"), **mining)
    rest = url.where("fixed is null").groupBy("host", "path").agg(F.first("tokens").alias("tokens")) \
        .select("host", "path", "tokens", F.explode("tokens").alias("key"))
    # Stored, so that the join below has its own shuffle and can split a URL that very many pages have.
    best = saved(rest.join(mined, "key").where(F.size(F.array_except("antecedent", "tokens")) == 0)
                 .groupBy("host", "path").agg(F.max(F.struct("confidence", "support", "verdict", "antecedent")).alias("best"))
                 .select(F.col("host").alias("its_host"), F.col("path").alias("its_path"), "best"), "judged-urls")
    same = F.col("fixed").isNull() & (F.col("host") == F.col("its_host")) & (F.col("path") == F.col("its_path"))
    return url.join(best, same, "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", "best.verdict", F.lit(default)).alias("verdict"),
        F.col("best.antecedent").alias("mined"))
