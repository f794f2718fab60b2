"""New ids that ascend with request order, above every id already in use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions import ordinal
from stagehand.model import RULES


def next_id_base(existing: DataFrame, id_col: str, floor: int = RULES.first_new_id) -> DataFrame:
    """One row, ``_base``: max(floor, largest ``id_col`` in ``existing``)."""
    return existing.agg(F.greatest(F.lit(floor).cast("long"),
                                   F.coalesce(F.max(id_col), F.lit(floor)).cast("long"))
                        .alias("_base"))


def assign_ids(rows: DataFrame, existing: DataFrame, id_col: str, new_col: str,
               order_col: str = "request_id", floor: int = RULES.first_new_id) -> DataFrame:
    """Give each row ``new_col`` = base + k for the row with the k-th smallest ``order_col``.

    The position comes from ``ordinal``, which counts rows per range of the order
    key and adds running offsets, so no single task sees all rows.  The base is
    one aggregated row, broadcast.
    """
    return assign_ids_from(rows, next_id_base(existing, id_col, floor), new_col, order_col)


def assign_ids_from(rows: DataFrame, base: DataFrame, new_col: str,
                    order_col: str = "request_id") -> DataFrame:
    """Like ``assign_ids`` with the base given as a one-row DataFrame with column ``_base``."""
    ranked = ordinal(rows, order_col, (), "_k")
    return (ranked.crossJoin(F.broadcast(base.select("_base")))
            .withColumn(new_col, F.col("_base") + F.col("_k"))
            .drop("_base", "_k"))


def assign_gig_ids(gig: DataFrame, proposals: DataFrame) -> DataFrame:
    """(request_id, new_gigid) for every distinct proposal, whatever its validity."""
    distinct = proposals.select("request_id").distinct()
    return assign_ids(distinct, gig, "gigid", "new_gigid").select("request_id", "new_gigid")
