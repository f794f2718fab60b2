"""Schemas, the table bundle and the scheduling rule thresholds."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


ACT = _schema(("actid", _L), ("actname", _S), ("genre", _S), ("standardfee", _L))
VENUE = _schema(("venueid", _L), ("venuename", _S), ("hirecost", _L), ("capacity", _L))
GIG = _schema(
    ("gigid", _L), ("venueid", _L), ("gigtitle", _S), ("gigdatetime", _TS), ("gigstatus", _S)
)
ACT_GIG = _schema(
    ("actid", _L), ("gigid", _L), ("actgigfee", _L), ("ontime", _TS), ("duration", _I)
)
GIG_TICKET = _schema(("gigid", _L), ("pricetype", _S), ("price", _L))
TICKET = _schema(
    ("ticketid", _L), ("gigid", _L), ("customername", _S), ("customeremail", _S),
    ("pricetype", _S), ("cost", _L),
)

PURCHASE_REQUEST = _schema(
    ("request_id", _L), ("gigid", _L), ("customername", _S), ("customeremail", _S),
    ("pricetype", _S), ("requested_at", _TS),
)
CANCEL_REQUEST = _schema(("request_id", _L), ("gigid", _L), ("actname", _S))
PROPOSED_SET = T.StructType([
    T.StructField("actid", _L), T.StructField("fee", _L),
    T.StructField("ontime", _TS), T.StructField("duration", _I),
])
GIG_PROPOSAL = _schema(
    ("request_id", _L), ("venuename", _S), ("gigtitle", _S), ("gigdatetime", _TS),
    ("adult_price", _L), ("sets", T.ArrayType(PROPOSED_SET)),
)

# Declared schema of every base table, in load order.
BASE_SCHEMAS: dict[str, T.StructType] = {
    "act": ACT,
    "venue": VENUE,
    "gig": GIG,
    "act_gig": ACT_GIG,
    "gig_ticket": GIG_TICKET,
    "ticket": TICKET,
}
REQUEST_SCHEMAS: dict[str, T.StructType] = {
    "purchase_request": PURCHASE_REQUEST,
    "cancel_request": CANCEL_REQUEST,
    "gig_proposal": GIG_PROPOSAL,
}

# Key columns of each base table, in key order.
KEYS: dict[str, tuple[str, ...]] = {
    "act": ("actid",),
    "venue": ("venueid",),
    "gig": ("gigid",),
    "act_gig": ("actid", "gigid", "ontime"),
    "gig_ticket": ("gigid", "pricetype"),
    "ticket": ("ticketid",),
}

# Columns that may hold NULL; every other base column is required.
NULLABLE = {("act", "genre")}
MONEY = {
    ("act", "standardfee"), ("venue", "hirecost"), ("act_gig", "actgigfee"),
    ("gig_ticket", "price"), ("ticket", "cost"),
}
TEXT_LIMIT = 100
ONE_CHAR = {("gig", "gigstatus"), ("gig_ticket", "pricetype"), ("ticket", "pricetype")}


@dataclass(frozen=True)
class Tables:
    """The six base tables.  Changes return a new ``Tables``; nothing mutates."""

    act: DataFrame
    venue: DataFrame
    gig: DataFrame
    act_gig: DataFrame
    gig_ticket: DataFrame
    ticket: DataFrame

    def __post_init__(self) -> None:
        # Joins move their keys to the front; keep every table in declared column order
        # (a projection only) so tables compare and union by position as well as by name.
        for name, schema in BASE_SCHEMAS.items():
            df = getattr(self, name)
            declared = schema.fieldNames()
            if df.columns != declared and sorted(df.columns) == sorted(declared):
                object.__setattr__(self, name, df.select(*declared))

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def with_(self, **changes: DataFrame) -> "Tables":
        return Tables(**{**dict(self.items()), **changes})


@dataclass(frozen=True)
class Requests:
    """The three raw request tables, as received."""

    purchase_request: DataFrame
    cancel_request: DataFrame
    gig_proposal: DataFrame


@dataclass(frozen=True)
class Rules:
    """Thresholds of the scheduling and booking rules, in minutes unless noted."""

    min_set: int = 15                 # a set lasts 15..90 minutes
    max_set: int = 90
    earliest_start_hour: int = 9      # gigs start from 09:00
    min_interval: int = 10            # a positive gap between sets is 10..30
    max_interval: int = 30
    travel: int = 60                  # an act needs 60 minutes between gigs
    turnaround: int = 180             # a venue needs 180 minutes between gigs
    min_gig_length: int = 60          # the last set ends 60+ minutes after the start
    loud_curfew_hour: int = 23        # rock or pop acts finish by 23:00
    late_curfew_hour: int = 25        # everyone else by 01:00 the next day
    loud_genres: tuple[str, ...] = ("rock", "pop")
    first_new_id: int = 10000         # generated ids start above this
    min_repeat_tickets: int = 2


RULES = Rules()
