"""Purchases accepted as a Structured Stream, with live seat counts and a sales board."""

from stagehand.streaming.demand import demand_by_hour_live, demand_by_hour_stream
from stagehand.streaming.replay import outcome_differences, stream_in_slices
from stagehand.streaming.sales import (
    purchase_outcome_counts_live, purchase_stream, seats_remaining_live, sell_tickets_stream,
    sold_out_alerts, stream_outcomes, stream_tickets,
)

__all__ = [
    "purchase_stream", "sell_tickets_stream", "stream_outcomes", "stream_tickets",
    "demand_by_hour_stream", "demand_by_hour_live", "stream_in_slices", "outcome_differences",
    "seats_remaining_live", "sold_out_alerts", "purchase_outcome_counts_live",
]
