"""A day's changes applied in order: proposals, then cancellations, then purchases."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.model import BASE_SCHEMAS, Requests, Tables
from stagehand.operators.full_audit import audit_all
from stagehand.plans.cancellations import cancel_acts
from stagehand.plans.proposals import create_gigs
from stagehand.plans.sales import sell_tickets
from stagehand.sources.tables import read_table, write_table


@dataclass(frozen=True)
class DailyRun:
    tables: Tables        # the published tables, read back from ``out``
    outcomes: DataFrame   # kind, request_id, outcome
    audit: DataFrame      # audit_all of the published tables


def daily_change_run(t: Tables, requests: Requests, work: str, out: str) -> DailyRun:
    """Run create_gigs, then cancel_acts on its result, then sell_tickets on that.

    Each step's outcomes and the tables it changed are written under ``work``
    (a shared, fresh folder) and read back, so the next step starts from short
    lineage and a lost executor never forces the earlier steps to run again;
    tables a step leaves alone are not copied.  The last step writes all six
    tables straight to ``out``, which must be a new location; the input is
    never overwritten.
    """
    spark = t.gig.sparkSession

    def settle(step: str, before: Tables, after: Tables, outcomes: DataFrame,
               folder: str | None = None) -> tuple[Tables, DataFrame]:
        # Only tables the step changed are written (a step returns the very same
        # DataFrame for a table it leaves alone); the others keep pointing at
        # where they were last written.  ``folder`` set means write all six there.
        target = folder or f"{work}/{step}/tables"
        kept = {}
        for name, df in after.items():
            if folder is None and df is getattr(before, name):
                kept[name] = df
            else:
                write_table(df, name, target)
                kept[name] = read_table(spark, target, name, BASE_SCHEMAS[name])
        outcomes.write.parquet(f"{work}/{step}/outcomes")
        return Tables(**kept), spark.read.parquet(f"{work}/{step}/outcomes")

    created = create_gigs(t, requests.gig_proposal)
    t1, o1 = settle("proposals", t, created.tables, created.outcomes.select("request_id", "outcome"))
    cancelled = cancel_acts(t1, requests.cancel_request)
    t2, o2 = settle("cancellations", t1, cancelled.tables,
                    cancelled.outcomes.select("request_id", "outcome"))
    sold = sell_tickets(t2, requests.purchase_request)
    published, o3 = settle("purchases", t2, sold.tables,
                           sold.outcomes.select("request_id", "outcome"), folder=out)
    outcomes = reduce(DataFrame.unionByName, [
        o1.withColumn("kind", F.lit("proposal")),
        o2.withColumn("kind", F.lit("cancellation")),
        o3.withColumn("kind", F.lit("purchase")),
    ]).select("kind", "request_id", "outcome")
    return DailyRun(published, outcomes, audit_all(published))
