"""Reference SQL for the streaming jobs.  Whatever the split into micro-batches, a sales
stream's final state equals the batch sale over all requests, so those statements wrap
the batch sale's SQL."""

from importlib import resources

_SELL = (resources.files("stagehand.plans") / "sell_tickets.sql").read_text()

# Outcome of every request: exactly the batch sale.
SELL_TICKETS_STREAM_SQL = _SELL

# Seats left per going-ahead gig at a known venue once the stream has sold its tickets.
SEATS_REMAINING_STREAM_SQL = f"""
WITH s AS ({_SELL}),
stored AS (SELECT gigid, COUNT(*) AS c FROM ticket GROUP BY gigid),
sold AS (SELECT gigid, COUNT(*) AS c FROM s WHERE outcome = 'accepted' GROUP BY gigid)
SELECT g.gigid, v.capacity,
       CAST(COALESCE(stored.c, 0) + COALESCE(sold.c, 0) AS BIGINT) AS sold,
       CAST(v.capacity - COALESCE(stored.c, 0) - COALESCE(sold.c, 0) AS BIGINT) AS seats_left
FROM gig g JOIN venue v ON v.venueid = g.venueid
LEFT JOIN stored ON stored.gigid = g.gigid
LEFT JOIN sold ON sold.gigid = g.gigid
WHERE g.gigstatus = 'G'
"""

# Requests and money taken per gig and outcome.
PURCHASE_OUTCOME_COUNTS_STREAM_SQL = f"""
WITH s AS ({_SELL})
SELECT gigid, outcome, CAST(COUNT(DISTINCT request_id) AS BIGINT) AS requests,
       CAST(COALESCE(SUM(CASE WHEN outcome = 'accepted' THEN cost END), 0) AS BIGINT) AS amount
FROM s GROUP BY gigid, outcome
"""

# Gigs whose last seat went while the stored requests were sold as one micro-batch (batch 0).
SOLD_OUT_ALERTS_SQL = f"""
WITH s AS ({_SELL}),
stored AS (SELECT gigid, COUNT(*) AS c FROM ticket GROUP BY gigid),
sold AS (SELECT gigid, COUNT(*) AS c FROM s WHERE outcome = 'accepted' GROUP BY gigid)
SELECT CAST(0 AS INTEGER) AS batch_id, g.gigid, v.capacity,
       CAST(COALESCE(stored.c, 0) + sold.c AS BIGINT) AS sold,
       CAST(v.capacity - COALESCE(stored.c, 0) - sold.c AS BIGINT) AS seats_left
FROM gig g JOIN venue v ON v.venueid = g.venueid
LEFT JOIN stored ON stored.gigid = g.gigid
JOIN sold ON sold.gigid = g.gigid
WHERE g.gigstatus = 'G' AND COALESCE(stored.c, 0) < v.capacity
  AND COALESCE(stored.c, 0) + sold.c >= v.capacity
"""

# Different requests per gig and clock hour.
DEMAND_BY_HOUR_STREAM_SQL = """
SELECT gigid, CAST(DATE_TRUNC('hour', requested_at) AS TIMESTAMP) AS hour,
       COUNT(DISTINCT request_id) AS requests
FROM purchase_request GROUP BY 1, 2
"""

STREAM_REFERENCE_SQL = {
    "demand_by_hour_stream": DEMAND_BY_HOUR_STREAM_SQL,
    "sell_tickets_stream": SELL_TICKETS_STREAM_SQL,
    "seats_remaining_stream": SEATS_REMAINING_STREAM_SQL,
    "purchase_outcome_counts_stream": PURCHASE_OUTCOME_COUNTS_STREAM_SQL,
    "sold_out_alerts": SOLD_OUT_ALERTS_SQL,
}
