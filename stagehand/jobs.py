"""One entry point per job: ``job(spark, path)`` reads the tables under ``path``
(``<path>/<table>.parquet``) and returns the job's result as a DataFrame.

These are what a scheduler or a notebook calls.  Jobs that change data also
have a function in ``stagehand.plans`` that returns the new tables for writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagehand.operators import audits, capacity, customers, finance, full_audit, lineups, related
from stagehand.plans import cancellations, changes, daily, ids, maintenance, proposals, sales
from stagehand.session import new_work_dir
from stagehand.sources import dump, export, generate
from stagehand import streaming
from stagehand.sources import tables as tables_io
from stagehand.model import Tables
from stagehand.sources.tables import load_requests, table_counts, write_table, write_tables


def _t(spark: SparkSession, path: str):
    return tables_io.StoredTables(spark, path)


# Line-ups and spans
def gig_lineup(spark: SparkSession, path: str) -> DataFrame:
    return lineups.gig_lineup(_t(spark, path))


def gig_spans(spark: SparkSession, path: str) -> DataFrame:
    return lineups.gig_spans(_t(spark, path))


def headline_acts(spark: SparkSession, path: str) -> DataFrame:
    return lineups.headline_acts(_t(spark, path))


def act_schedule(spark: SparkSession, path: str) -> DataFrame:
    return lineups.act_schedule(_t(spark, path))


def venue_schedule(spark: SparkSession, path: str) -> DataFrame:
    return lineups.venue_schedule(_t(spark, path))


# Money
def gig_costs(spark: SparkSession, path: str) -> DataFrame:
    return finance.gig_costs(_t(spark, path))


def gig_revenue(spark: SparkSession, path: str) -> DataFrame:
    return finance.gig_revenue(_t(spark, path))


def tickets_to_break_even(spark: SparkSession, path: str) -> DataFrame:
    return finance.tickets_to_break_even(_t(spark, path))


def gig_profit_and_loss(spark: SparkSession, path: str) -> DataFrame:
    return finance.gig_profit_and_loss(_t(spark, path))


def average_ticket_price(spark: SparkSession, path: str) -> DataFrame:
    return finance.average_ticket_price(_t(spark, path))


def booking_break_even(spark: SparkSession, path: str) -> DataFrame:
    return finance.booking_break_even(_t(spark, path))


def feasible_bookings(spark: SparkSession, path: str) -> DataFrame:
    return finance.feasible_bookings(_t(spark, path))


# Customers
def headline_sales_by_year(spark: SparkSession, path: str) -> DataFrame:
    return customers.headline_sales_by_year(_t(spark, path))


def repeat_customers(spark: SparkSession, path: str) -> DataFrame:
    return customers.repeat_customers(_t(spark, path))


def every_year_customers(spark: SparkSession, path: str) -> DataFrame:
    return customers.every_year_customers(_t(spark, path))


def headliner_loyalty_by_year(spark: SparkSession, path: str) -> DataFrame:
    return customers.headliner_loyalty_by_year(_t(spark, path))


def related_headliners(spark: SparkSession, path: str) -> DataFrame:
    """For each headliner name, the five others with whom it shares the most customers."""
    return related.related_headliners(_t(spark, path))


def customer_directory(spark: SparkSession, path: str) -> DataFrame:
    """Build the table of ticket buyers, save it to a fresh folder and return it."""
    t = _t(spark, path)
    return _saved(spark, "customer_directory", t, (), customer=customers.customer_directory(t))


def affected_customers(spark: SparkSession, path: str) -> DataFrame:
    return customers.affected_customers(_t(spark, path))


def refund_amounts(spark: SparkSession, path: str) -> DataFrame:
    return customers.refund_amounts(_t(spark, path))


# Capacity
def seats_remaining(spark: SparkSession, path: str) -> DataFrame:
    return capacity.seats_remaining(_t(spark, path))


def sold_out_gigs(spark: SparkSession, path: str) -> DataFrame:
    return capacity.sold_out_gigs(_t(spark, path))


# Rule audits
def audit_columns(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_columns(_t(spark, path))


def audit_primary_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_primary_keys(_t(spark, path))


def audit_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_foreign_keys(_t(spark, path))


def audit_set_length(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_set_length(_t(spark, path))


def audit_start_window(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_start_window(_t(spark, path))


def audit_first_set(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_first_set(_t(spark, path))


def audit_set_overlap(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_set_overlap(_t(spark, path))


def audit_intervals(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_intervals(_t(spark, path))


def audit_same_act_break(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_same_act_break(_t(spark, path))


def audit_act_double_booking(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_act_double_booking(_t(spark, path))


def audit_act_travel(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_act_travel(_t(spark, path))


def audit_venue_turnaround(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_venue_turnaround(_t(spark, path))


def audit_min_length(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_min_length(_t(spark, path))


def audit_curfew(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_curfew(_t(spark, path))


def audit_single_fee(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_single_fee(_t(spark, path))


def audit_ticket_cost(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_ticket_cost(_t(spark, path))


def audit_capacity(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_capacity(_t(spark, path))


def audit_all(spark: SparkSession, path: str) -> DataFrame:
    return full_audit.audit_all(_t(spark, path))


def violation_summary(spark: SparkSession, path: str) -> DataFrame:
    return full_audit.violation_summary(_t(spark, path))


# Purchases and ids
def dedupe_purchase_requests(spark: SparkSession, path: str) -> DataFrame:
    return sales.dedupe_purchase_requests(load_requests(spark, path).purchase_request)


def assign_ids(spark: SparkSession, path: str) -> DataFrame:
    return ids.assign_gig_ids(_t(spark, path).gig, load_requests(spark, path).gig_proposal)


def _saved(spark: SparkSession, job: str, tables: Tables, changed: tuple[str, ...],
           **results: DataFrame) -> DataFrame:
    """Write the changed tables and a job's results to a fresh folder; return the first result
    as read back from there."""
    out = new_work_dir(spark, job)
    for name, df in results.items():
        df.write.parquet(f"{out}/{name}")
    for name in changed:
        write_table(getattr(tables, name), name, out)
    return spark.read.parquet(f"{out}/{next(iter(results))}")


def sell_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Sell the requested tickets, save the new ticket table and return each request's outcome."""
    sale = sales.sell_tickets(_t(spark, path), load_requests(spark, path).purchase_request)
    return _saved(spark, "sell_tickets", sale.tables, ("ticket",), outcomes=sale.outcomes)


# Purchases as a stream
def _request_source(path: str) -> str:
    """A stream source path matching ``purchase_request.parquet`` whether it is one file or a
    folder of files (a file stream source needs a folder or a glob)."""
    return f"{path.rstrip('/')}/purchase_request.parque[t]"


def _run_sales_stream(spark: SparkSession, path: str) -> str:
    """Run the sales stream over the stored purchase requests until they are all processed;
    return the folder holding its state."""
    work = new_work_dir(spark, "sales_stream")
    q = streaming.sell_tickets_stream(
        _t(spark, path), streaming.purchase_stream(spark, _request_source(path)),
        f"{work}/state", f"{work}/checkpoint")
    q.awaitTermination()
    return f"{work}/state"


def sell_tickets_stream(spark: SparkSession, path: str) -> DataFrame:
    return streaming.stream_outcomes(spark, _run_sales_stream(spark, path))


def seats_remaining_stream(spark: SparkSession, path: str) -> DataFrame:
    return streaming.seats_remaining_live(spark, _run_sales_stream(spark, path))


def purchase_outcome_counts_stream(spark: SparkSession, path: str) -> DataFrame:
    return streaming.purchase_outcome_counts_live(spark, _run_sales_stream(spark, path))


def sold_out_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Gigs whose last seat went during the sales stream, with the micro-batch that sold it,
    as a feed for notifications."""
    return streaming.sold_out_alerts(spark, _run_sales_stream(spark, path)).select(
        "batch_id", "gigid", "capacity", "sold", "seats_left")


def demand_by_hour_stream(spark: SparkSession, path: str) -> DataFrame:
    """Count the stored purchase requests per gig and hour as a stream; return the final counts."""
    work = new_work_dir(spark, "demand_by_hour")
    requests = streaming.purchase_stream(spark, _request_source(path))
    streaming.demand_by_hour_stream(requests, f"{work}/counts", f"{work}/checkpoint").awaitTermination()
    return streaming.demand_by_hour_live(spark, f"{work}/counts")


def stream_replay_audit(spark: SparkSession, path: str) -> DataFrame:
    """Sell all stored requests as a stream and as one batch; return every difference."""
    t, requests = _t(spark, path), load_requests(spark, path).purchase_request
    state = streaming.stream_in_slices(t, requests, new_work_dir(spark, "stream_replay"))
    return streaming.outcome_differences(streaming.stream_outcomes(spark, state),
                                         sales.sell_tickets(t, requests).outcomes)


# Cancellations
def cancellation_precheck(spark: SparkSession, path: str) -> DataFrame:
    return cancellations.cancellation_precheck(_t(spark, path), load_requests(spark, path).cancel_request)


def reschedule_lineup(spark: SparkSession, path: str) -> DataFrame:
    return cancellations.reschedule_lineup(_t(spark, path), load_requests(spark, path).cancel_request)


def cancel_gigs(spark: SparkSession, path: str) -> DataFrame:
    """Cancel gigs whose headliner withdraws; save the new tables and the customers to contact,
    and return the refunds."""
    done = cancellations.cancel_gigs(_t(spark, path), load_requests(spark, path).cancel_request)
    return _saved(spark, "cancel_gigs", done.tables, ("gig", "ticket"), refunds=done.refunds,
                  customers=done.customers)


def cancel_acts(spark: SparkSession, path: str) -> DataFrame:
    """Apply act cancellations; save the new tables, the changed line-ups and the customers of
    cancelled gigs, and return each request's outcome."""
    done = cancellations.cancel_acts(_t(spark, path), load_requests(spark, path).cancel_request)
    return _saved(spark, "cancel_acts", done.tables, ("gig", "act_gig", "ticket"),
                  outcomes=done.outcomes, lineups=done.lineups, customers=done.customers)


# Proposals
def screen_gig_proposals(spark: SparkSession, path: str) -> DataFrame:
    return proposals.screen_gig_proposals(_t(spark, path), load_requests(spark, path).gig_proposal)


def proposal_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return proposals.proposal_conflicts(_t(spark, path), load_requests(spark, path).gig_proposal)


def create_gigs(spark: SparkSession, path: str) -> DataFrame:
    """Accept or reject proposed gigs, save the new tables and return each proposal's outcome."""
    done = proposals.create_gigs(_t(spark, path), load_requests(spark, path).gig_proposal)
    return _saved(spark, "create_gigs", done.tables, ("gig", "act_gig", "gig_ticket"),
                  outcomes=done.outcomes)


# Housekeeping
def cascade_delete(spark: SparkSession, path: str) -> DataFrame:
    """Delete venues without capacity and all that depends on them; write the remaining
    tables to a fresh folder and return the rows deleted per table."""
    t = _t(spark, path)
    result = maintenance.cascade_delete(t, maintenance.venues_without_capacity(t))
    write_tables(result.tables, new_work_dir(spark, "cascade_delete"))
    return result.counts


def quarantine_bad_rows(spark: SparkSession, path: str) -> DataFrame:
    """Write the clean tables and, whole, the rows set aside to a fresh folder; return why each
    row was set aside."""
    q = maintenance.quarantine_bad_rows(_t(spark, path))
    out = new_work_dir(spark, "quarantine")
    write_tables(q.clean, f"{out}/clean")
    for name, df in q.set_aside.items():
        df.write.parquet(f"{out}/set_aside/{name}")
    return maintenance.quarantine_report(
        {name: spark.read.parquet(f"{out}/set_aside/{name}") for name in q.set_aside})


# Data sets
def load_tables(spark: SparkSession, path: str) -> DataFrame:
    """Read the six tables with their declared schema, save them to a fresh folder, and
    count the rows read back from there."""
    out = new_work_dir(spark, "load_tables")
    write_tables(tables_io.load_tables(spark, path), out)
    return table_counts(_t(spark, out))


def publish_dump(spark: SparkSession, path: str) -> DataFrame:
    """Write the rows that the booking application's database accepts as a text dump in a fresh
    folder; return their lines."""
    out = new_work_dir(spark, "publish_dump")
    maintenance.publishable_lines(_t(spark, path)).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    dump.write_copy_dump(lines, f"{out}/dump")
    return lines


def export_report(spark: SparkSession, path: str) -> DataFrame:
    """Write gig_lineup as ordered text lines to a fresh folder and return the numbered lines."""
    lines = export.lineup_lines(lineups.gig_lineup(_t(spark, path)))
    export.write_lines(lines, new_work_dir(spark, "export_report"))
    return lines


def generate_dataset(spark: SparkSession, path: str, seed: int = 42) -> DataFrame:
    """Generate as many gigs as the stored data set holds, booked at its venues with its acts,
    write them to a fresh folder and count the rows written per table."""
    t = _t(spark, path)
    acts, venues = t.act.dropDuplicates(["actid"]), t.venue.dropDuplicates(["venueid"])
    ds = generate.generate_dataset(spark, t.gig.count(), seed, acts, venues,
                                   n_acts=acts.count(), n_venues=venues.count())
    out = new_work_dir(spark, "generated")
    write_tables(ds, out)
    return table_counts(_t(spark, out))


# The daily run
def daily_change_run(spark: SparkSession, path: str) -> DataFrame:
    """Apply proposals, cancellations and purchases in order and publish the new data set."""
    work = new_work_dir(spark, "daily_change_run")
    run = daily.daily_change_run(_t(spark, path), load_requests(spark, path), f"{work}/steps",
                                 f"{work}/published")
    run.audit.write.parquet(f"{work}/audit")
    return run.outcomes


def publish_changes(spark: SparkSession, path: str) -> DataFrame:
    """Run the daily changes and write only the rows they added, altered or removed to a fresh folder."""
    work, t = new_work_dir(spark, "publish_changes"), _t(spark, path)
    daily.daily_change_run(t, load_requests(spark, path), f"{work}/steps", f"{work}/published")
    return _saved(spark, "changes", t, (), changes=changes.changes_between(t, _t(spark, f"{work}/published")))
