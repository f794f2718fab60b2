"""Reference SQL for proposal clashes with stored gigs, built on the screening SQL."""

from importlib import resources

_SCREEN = (resources.files("stagehand.plans") / "screen_gig_proposals.sql").read_text()

# Screened proposals against stored going-ahead gigs: venue turnaround under 180 minutes
# (overlaps included), and each proposed set against the same act's stored sets.
PROPOSAL_CONFLICTS_SQL = f"""
WITH sc AS ({_SCREEN}),
ok AS (SELECT request_id, venueid FROM sc WHERE reason IS NULL),
ps AS (SELECT request_id, UNNEST(sets) AS st FROM gig_proposal
       WHERE request_id IN (SELECT request_id FROM ok)),
pset AS (SELECT DISTINCT request_id, st.actid AS actid, st.ontime AS ontime,
                st.ontime + st.duration * INTERVAL 1 MINUTE AS endtime FROM ps),
pspan AS (SELECT ok.request_id, ok.venueid, g.gigdatetime AS s, MAX(pset.endtime) AS e
          FROM ok JOIN gig_proposal g ON g.request_id = ok.request_id
          JOIN pset ON pset.request_id = ok.request_id
          GROUP BY ok.request_id, ok.venueid, g.gigdatetime),
live AS (SELECT gigid, venueid, gigdatetime FROM gig WHERE gigstatus = 'G'),
sset AS (SELECT DISTINCT actid, gigid, ontime, ontime + duration * INTERVAL 1 MINUTE AS endtime
         FROM act_gig WHERE gigid IN (SELECT gigid FROM live)),
sspan AS (SELECT l.gigid, l.venueid, l.gigdatetime AS s,
                 COALESCE(MAX(a.ontime + a.duration * INTERVAL 1 MINUTE), l.gigdatetime) AS e
          FROM live l LEFT JOIN act_gig a ON a.gigid = l.gigid
          GROUP BY l.gigid, l.venueid, l.gigdatetime)
SELECT p.request_id, s.gigid, 'venue_turnaround' AS conflict
FROM pspan p JOIN sspan s ON p.venueid = s.venueid
WHERE s.s < p.e + INTERVAL 180 MINUTE AND p.s < s.e + INTERVAL 180 MINUTE
UNION
SELECT p.request_id, s.gigid,
       CASE WHEN p.ontime < s.endtime AND s.ontime < p.endtime THEN 'act_double_booking'
            ELSE 'act_travel' END AS conflict
FROM pset p JOIN sset s ON p.actid = s.actid
WHERE (p.ontime < s.endtime AND s.ontime < p.endtime)
   OR (s.ontime >= p.endtime AND s.ontime < p.endtime + INTERVAL 60 MINUTE)
   OR (p.ontime >= s.endtime AND p.ontime < s.endtime + INTERVAL 60 MINUTE)
"""

# Outcome of each proposal taken one at a time in request order: its screening reason, a clash
# with a stored gig, a clash with an earlier accepted proposal, or accepted with a new gig id.
# The walk over candidates carries the list of accepted ones.
CREATE_GIGS_SQL = f"""
WITH RECURSIVE sc AS ({_SCREEN}),
stored AS (SELECT DISTINCT request_id FROM ({PROPOSAL_CONFLICTS_SQL})),
cand AS (SELECT sc.request_id, sc.venueid, g.gigdatetime AS s,
                ROW_NUMBER() OVER (ORDER BY sc.request_id) AS k
         FROM sc JOIN gig_proposal g ON g.request_id = sc.request_id
         WHERE sc.reason IS NULL AND sc.request_id NOT IN (SELECT request_id FROM stored)),
cs AS (SELECT DISTINCT c.request_id, st.actid AS actid, st.ontime AS ontime,
              st.ontime + st.duration * INTERVAL 1 MINUTE AS endtime
       FROM cand c JOIN (SELECT request_id, UNNEST(sets) AS st FROM gig_proposal) u
         ON u.request_id = c.request_id),
span AS (SELECT c.request_id, c.venueid, c.s, MAX(cs.endtime) AS e
         FROM cand c JOIN cs ON cs.request_id = c.request_id GROUP BY c.request_id, c.venueid, c.s),
edges AS (
    SELECT a.request_id AS first, b.request_id AS second
    FROM span a JOIN span b ON a.venueid = b.venueid AND a.request_id < b.request_id
    WHERE b.s < a.e + INTERVAL 180 MINUTE AND a.s < b.e + INTERVAL 180 MINUTE
    UNION
    SELECT a.request_id, b.request_id
    FROM cs a JOIN cs b ON a.actid = b.actid AND a.request_id < b.request_id
    WHERE (a.ontime < b.endtime AND b.ontime < a.endtime)
       OR (b.ontime >= a.endtime AND b.ontime < a.endtime + INTERVAL 60 MINUTE)
       OR (a.ontime >= b.endtime AND a.ontime < b.endtime + INTERVAL 60 MINUTE)),
walk(k, accepted) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[])
    UNION ALL
    SELECT w.k + 1,
           CASE WHEN EXISTS (SELECT 1 FROM edges e
                             WHERE e.second = c.request_id AND list_contains(w.accepted, e.first))
                THEN w.accepted ELSE list_append(w.accepted, c.request_id) END
    FROM walk w JOIN cand c ON c.k = w.k + 1),
ok AS (SELECT UNNEST(accepted) AS request_id FROM walk
       WHERE k = (SELECT COALESCE(MAX(k), 0) FROM cand)),
ids AS (SELECT request_id,
               (SELECT GREATEST(10000, COALESCE(MAX(gigid), 10000)) FROM gig)
               + ROW_NUMBER() OVER (ORDER BY request_id) AS gigid
        FROM ok)
SELECT sc.request_id,
       CASE WHEN sc.reason IS NOT NULL THEN sc.reason
            WHEN sc.request_id IN (SELECT request_id FROM stored) THEN 'clash_stored'
            WHEN ids.gigid IS NULL THEN 'clash_batch'
            ELSE 'accepted' END AS outcome,
       sc.venueid, CAST(ids.gigid AS BIGINT) AS gigid
FROM sc LEFT JOIN ids ON ids.request_id = sc.request_id
"""

PROPOSAL_REFERENCE_SQL = {"proposal_conflicts": PROPOSAL_CONFLICTS_SQL, "create_gigs": CREATE_GIGS_SQL}
