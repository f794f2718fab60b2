"""Reference SQL for the combined rule audit and its summary, built from the single audits'
SQL.  Row keys and details are text in the same form as the combined audit writes them."""

from importlib import resources


def _audit(name: str) -> str:
    return (resources.files("stagehand.operators") / f"audit_{name}.sql").read_text()


def _ts(col: str) -> str:
    return f"strftime({col}, '%Y-%m-%d %H:%M:%S')"


def _key(*parts: str) -> str:
    return " || '|' || ".join(f"CAST({p} AS VARCHAR)" for p in parts)


# The gig a row key of each table concerns, as the audits attach it (NULL for act and venue).
_GIG_OF_KEY = ("CASE table_name"
               " WHEN 'gig' THEN TRY_CAST(row_key AS BIGINT)"
               " WHEN 'act_gig' THEN TRY_CAST(split_part(row_key, '|', 2) AS BIGINT)"
               " WHEN 'gig_ticket' THEN TRY_CAST(split_part(row_key, '|', 1) AS BIGINT)"
               " WHEN 'ticket' THEN (SELECT MIN(t.gigid) FROM ticket t"
               "                     WHERE CAST(t.ticketid AS VARCHAR) = row_key)"
               " END")

# (rule, table, gig column, row key parts, detail text) of the rules on one table.
_FIXED = [
    ("set_length", "act_gig", "gigid", ("actid", "gigid", _ts("ontime")),
     "CAST(duration AS VARCHAR)"),
    ("start_window", "gig", "gigid", ("gigid",), _ts("gigdatetime")),
    ("first_set", "gig", "gigid", ("gigid",), _ts("first_ontime")),
    ("set_overlap", "act_gig", "gigid",
     ("gigid", "actid_a", _ts("ontime_a"), "actid_b", _ts("ontime_b")), "NULL"),
    ("intervals", "act_gig", "gigid", ("gigid", "actid", _ts("ontime")),
     "CAST(gap_minutes AS VARCHAR)"),
    ("same_act_break", "act_gig", "gigid", ("gigid", "actid", _ts("ontime")), "NULL"),
    ("act_double_booking", "act_gig", "gigid_a",
     ("actid", "gigid_a", _ts("ontime_a"), "gigid_b", _ts("ontime_b")), "NULL"),
    ("act_travel", "act_gig", "gigid_a",
     ("actid", "gigid_a", _ts("ontime_a"), "gigid_b", _ts("ontime_b")),
     "CAST(gap_minutes AS VARCHAR)"),
    ("venue_turnaround", "gig", "gigid_a", ("venueid", "gigid_a", "gigid_b"),
     "CAST(gap_minutes AS VARCHAR)"),
    ("min_length", "gig", "gigid", ("gigid",), "CAST(minutes AS VARCHAR)"),
    ("curfew", "gig", "gigid", ("gigid",), _ts("endtime")),
    ("single_fee", "act_gig", "gigid", ("gigid", "actid"),
     "CAST(min_fee AS VARCHAR) || '..' || CAST(max_fee AS VARCHAR)"),
    ("ticket_cost", "ticket", "gigid", ("ticketid",), "problem"),
    ("capacity", "gig", "gigid", ("gigid",),
     "CAST(tickets AS VARCHAR) || '/' || CAST(capacity AS VARCHAR)"),
]

_PARTS = [
    f"SELECT 'columns' AS rule, table_name, {_GIG_OF_KEY} AS gigid, "
    f"{_key('table_name', 'row_key', 'column_name', '"check"')} AS row_key, "
    f"CAST(\"check\" AS VARCHAR) AS detail FROM ({_audit('columns')}) x",
    f"SELECT 'primary_keys', table_name, {_GIG_OF_KEY}, {_key('table_name', 'row_key')}, "
    f"CAST(occurrences AS VARCHAR) FROM ({_audit('primary_keys')}) x",
    f"SELECT 'foreign_keys', table_name, {_GIG_OF_KEY}, "
    f"{_key('table_name', 'row_key', 'reference')}, reference FROM ({_audit('foreign_keys')}) x",
] + [
    f"SELECT '{rule}', '{table}', CAST({gig} AS BIGINT), {_key(*parts)}, {detail} "
    f"FROM ({_audit(rule)}) x"
    for rule, table, gig, parts, detail in _FIXED
]

# Every violation of every rule: rule, table_name, gigid, row_key, detail.
AUDIT_ALL_SQL = "\nUNION ALL\n".join(_PARTS)

# Violations and distinct gigs per rule and table.
VIOLATION_SUMMARY_SQL = f"""
SELECT rule, table_name, CAST(COUNT(*) AS BIGINT) AS violations,
       CAST(COUNT(DISTINCT gigid) AS BIGINT) AS gigs
FROM ({AUDIT_ALL_SQL}) v
GROUP BY rule, table_name
"""

AUDIT_REFERENCE_SQL = {"audit_all": AUDIT_ALL_SQL, "violation_summary": VIOLATION_SUMMARY_SQL}
