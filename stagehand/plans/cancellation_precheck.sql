-- Each act cancellation judged alone by the quick single-gap rule.
WITH r AS (SELECT DISTINCT request_id, gigid, actname FROM cancel_request),
names AS (SELECT actname, MIN(actid) AS actid FROM act GROUP BY actname),
s AS (SELECT DISTINCT actid, gigid, ontime, duration, ontime + duration * INTERVAL 1 MINUTE AS endtime FROM act_gig),
j AS (
    SELECT r.request_id, r.gigid, g.gigdatetime AS start, n.actid,
           CASE
             WHEN r.actname IS NULL OR NOT regexp_matches(r.actname, '[^\x00-\x20]') THEN 'bad_input'
             WHEN g.gigid IS NULL THEN 'unknown_gig'
             WHEN g.gigstatus <> 'G' THEN 'cancelled_gig'
             WHEN n.actid IS NULL THEN 'unknown_act'
             WHEN NOT EXISTS (SELECT 1 FROM s WHERE s.gigid = r.gigid AND s.actid = n.actid) THEN 'not_on_bill'
           END AS bad
    FROM r LEFT JOIN gig g ON g.gigid = r.gigid LEFT JOIN names n ON n.actname = r.actname
),
v AS (
    SELECT j.request_id, j.start,
           (SELECT SUM(duration) FROM s WHERE s.gigid = j.gigid AND s.actid = j.actid) AS d,
           (SELECT MAX(endtime) FROM s WHERE s.gigid = j.gigid AND s.actid = j.actid) AS l,
           (SELECT MAX(endtime) FROM s WHERE s.gigid = j.gigid) AS gig_end,
           j.gigid, j.actid
    FROM j WHERE j.bad IS NULL
),
w AS (
    SELECT v.*,
           (SELECT MAX(endtime) FROM s WHERE s.gigid = v.gigid AND s.actid <> v.actid AND s.endtime <= v.l) AS p,
           (SELECT MIN(ontime) FROM s WHERE s.gigid = v.gigid AND s.actid <> v.actid AND s.ontime > v.l) AS n
    FROM v
),
x AS (
    SELECT w.*, l = gig_end AS headliner,
           CASE WHEN n IS NOT NULL AND p IS NOT NULL THEN date_diff('minute', p, n) - d
                WHEN n IS NOT NULL THEN date_diff('minute', start, n) - d
                WHEN p IS NOT NULL THEN date_diff('minute', start, p) END AS gap
    FROM w
)
SELECT request_id,
       CASE WHEN headliner OR (n IS NOT NULL AND (gap < 10 OR gap > 30)) OR (n IS NULL AND p IS NOT NULL AND gap < 60)
            THEN 'cancel_gig' ELSE 'drop_act' END AS decision,
       CASE WHEN headliner THEN 'headliner' END AS reason,
       CAST(d AS BIGINT) AS cancelled_minutes,
       CAST(CASE WHEN NOT headliner THEN gap END AS BIGINT) AS gap_minutes
FROM x
UNION ALL
SELECT request_id, 'rejected', bad, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM j WHERE bad IS NOT NULL
