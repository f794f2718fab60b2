"""stagehand: live-event scheduling and ticketing analytics on Apache Spark.

The library works on six tables (act, venue, gig, act_gig, gig_ticket,
ticket) and three request tables (purchase_request, cancel_request,
gig_proposal).  Everything is a function from DataFrames to DataFrames:

* ``stagehand.sources``   load, dump, export and generate data sets
* ``stagehand.operators`` reports and whole-table rule audits
* ``stagehand.plans``     batch change processing (sales, cancellations,
  proposals, deletes, the daily run)
* ``stagehand.streaming`` purchases accepted as a Structured Stream
* ``stagehand.jobs``      one entry point per job, taking (spark, path)
"""

from stagehand.model import Tables, Requests, Rules, RULES

__all__ = ["Tables", "Requests", "Rules", "RULES"]
