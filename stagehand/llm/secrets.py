"""Find credentials in texts and tell live ones from widely copied examples.

Candidates are found by their form.  Over the whole corpus, each candidate's hash is counted by
distinct repositories and owners: a string that many owners have is an example from some manual,
one that a single owner or two have looks live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.common import let, running, saved

#: Kinds of credentials in report order.  Runs of too few characters can't match, which is the same
#: as matching whole runs and dropping the short ones.
ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
#: Long strings of letters and digits in no known format; only ownership shows what they are.
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
LEAST_VALUE = 12

#: Before every place in a text.
_FAR = 1 - (1 << 31)
_SPANS = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"


def _spans(text: Column, kind: str, pattern: str, order: int) -> Column:
    """All matches, leftmost first and without overlap, with their places in code points."""
    def place(m: Column, end: Column) -> Column:
        value = F.regexp_extract(m, ASSIGN, 2) if kind == "assign" else m
        return F.struct((end - F.length(m)).alias("start"), F.lit(order).alias("order"),
                        end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))

    def placed_all(found: Column) -> Column:
        # Each match ends after the text before it, which no match covers, and all earlier ones.
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, gap: F.length(gap) + F.length(m))
        return F.zip_with(found, running(steps, lambda n, x: n + x, F.lit(0)), place)

    placed = F.filter(let(F.regexp_extract_all(text, F.lit(pattern), 0), placed_all),
                      lambda s: F.length(s["value"]) >= LEAST_VALUE)
    return F.when(text.rlike(pattern), placed.cast(_SPANS)).otherwise(F.array().cast(_SPANS))


def _apart(opaque: Column, known: Column) -> Column:
    """The ``opaque`` spans that overlap no ``known`` one."""
    def reach(spans: Column, bound: Column, known_bound: str) -> Column:
        """For each span, the furthest that known ones up to it reach."""
        return running(F.transform(spans, lambda s: F.when(s["kind"] != "opaque", bound * s[known_bound]).otherwise(F.lit(_FAR))),
                       lambda a, b: F.greatest(a, b), F.lit(_FAR))

    def chosen(spans: Column) -> Column:
        before = reach(spans, F.lit(1), "end")
        after = F.reverse(reach(F.reverse(spans), F.lit(-1), "start"))
        free = F.zip_with(F.zip_with(spans, before, lambda s, end: F.when(end <= s["start"], s)), after,
                          lambda s, start: F.when(-start >= s["end"], s))
        return F.filter(free, lambda s: s["kind"] == "opaque")

    return F.when(F.size(known) == 0, opaque).otherwise(let(F.array_sort(F.concat(known, opaque)), chosen))


def find_candidates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """``id``, ``repository``, ``owner`` and ``spans`` of every text, sorted by place.

    Kinds are those of ``PATTERNS``, and ``opaque`` for long mixed strings that overlap none of them.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.select(
        F.col(id_col).alias("id"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
          for c, name in ((repository_col, "repository"), (owner_col, "owner"))),
        F.concat(*(_spans(text, k, p, i) for i, (k, p) in enumerate(PATTERNS.items()))).alias("known"),
        _spans(text, "opaque", OPAQUE, len(PATTERNS)).alias("opaque"))
    return found.select("id", "repository", "owner", F.array_sort(
        F.concat("known", _apart(F.col("opaque"), F.col("known")))).alias("spans"))


def find_secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source", max_owners: int = 2) -> DataFrame:
    """Each text's credentials and whether they look live.

    A value is ``live`` if at most ``max_owners`` owners have it anywhere in the corpus, however many
    of their repositories do; otherwise it is an example.  Returns the id column and ``spans``:
    ``start``, ``end`` (code points), ``kind``, ``repositories``, ``owners`` and ``live``, in order of
    place.  Opaque strings are reported only if live.  Null owners count as one owner, and so do null
    repositories.  Null and empty texts and texts without finds get an empty list.  Every row is
    searched on its own, so ids may be null or repeated.  An empty table gives no rows.
    """
    found = saved(find_candidates(docs, id_col=id_col, text_col=text_col, repository_col=repository_col,
                                  owner_col=owner_col)
                  .withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.select("row", "owner", "repository", F.explode("spans").alias("s")) \
        .withColumn("value", F.xxhash64("s.value"))
    # Stored, so that the join below has its own shuffle and can split a very widely copied value.
    owned = saved(each.select("value", "owner", "repository").distinct()
                  .groupBy("value", "owner").agg(F.count("*").alias("n"))
                  .groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners")), "owners")
    judged = each.join(owned, "value").withColumn("live", F.col("owners") <= max_owners) \
        .where("s.kind != 'opaque' or live") \
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
            "s.start", "s.order", "s.end", "s.kind", "repositories", "owners", "live"))).alias("spans"))
    none = F.array().cast(judged.schema["spans"].dataType)
    return found.select("id", "row").join(judged, "row", "left") \
        .select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans"))
