-- First failing check of each proposal on its own fields and line-up, else NULL.
WITH p AS (SELECT * FROM gig_proposal),
v AS (SELECT venuename, MIN(venueid) AS venueid FROM venue GROUP BY venuename),
raw AS (SELECT request_id, UNNEST(sets) AS st FROM p),
s AS (SELECT request_id, st.actid AS actid, st.fee AS fee, st.ontime AS ontime, st.duration AS duration
      FROM raw),
bad_set AS (SELECT DISTINCT request_id FROM s
            WHERE actid IS NULL OR fee IS NULL OR ontime IS NULL OR duration IS NULL),
good AS (SELECT request_id, actid, fee, ontime, duration,
                ontime + duration * INTERVAL 1 MINUTE AS endtime
         FROM s WHERE actid IS NOT NULL AND fee IS NOT NULL AND ontime IS NOT NULL
                  AND duration IS NOT NULL),
ds AS (SELECT DISTINCT request_id, actid, ontime, duration, endtime FROM good),
unknown_act AS (SELECT DISTINCT request_id FROM good WHERE actid NOT IN (SELECT actid FROM act)),
set_length AS (SELECT DISTINCT request_id FROM good WHERE duration < 15 OR duration > 90),
span AS (SELECT request_id, MIN(ontime) AS first_on, MAX(endtime) AS last_end
         FROM good GROUP BY request_id),
overlap AS (SELECT DISTINCT a.request_id FROM ds a JOIN ds b ON a.request_id = b.request_id
            WHERE (a.ontime < b.ontime OR (a.ontime = b.ontime AND (a.actid < b.actid
                   OR (a.actid = b.actid AND a.duration < b.duration))))
              AND a.ontime < b.endtime AND b.ontime < a.endtime),
gaps AS (SELECT request_id, ontime,
                MAX(endtime) OVER (PARTITION BY request_id ORDER BY ontime, actid, duration
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
         FROM ds),
gap_min AS (SELECT request_id,
                   CAST(trunc((epoch(ontime) - epoch(prev_end)) / 60) AS BIGINT) AS gap
            FROM gaps WHERE prev_end IS NOT NULL),
bad_gap AS (SELECT DISTINCT request_id FROM gap_min WHERE (gap > 0 AND gap < 10) OR gap > 30),
prev AS (SELECT request_id, actid, ontime, LAG(actid) OVER w AS pa, LAG(endtime) OVER w AS pe
         FROM ds WINDOW w AS (PARTITION BY request_id ORDER BY ontime, actid, duration)),
brk AS (SELECT DISTINCT request_id FROM prev WHERE pa = actid AND pe = ontime),
loud AS (SELECT DISTINCT g.request_id FROM good g JOIN act a ON a.actid = g.actid
         WHERE a.genre IN ('rock', 'pop')),
fees AS (SELECT DISTINCT request_id FROM (SELECT request_id, actid FROM good
                                           GROUP BY request_id, actid
                                           HAVING COUNT(DISTINCT fee) > 1))
SELECT p.request_id, v.venueid,
  CASE
    WHEN p.venuename IS NULL OR NOT regexp_matches(p.venuename, '[^\x00-\x20]')
         OR length(p.venuename) > 100
         OR p.gigtitle IS NULL OR NOT regexp_matches(p.gigtitle, '[^\x00-\x20]')
         OR length(p.gigtitle) > 100
         OR p.adult_price IS NULL OR p.adult_price < 0 OR p.sets IS NULL OR len(p.sets) = 0
         OR p.request_id IN (SELECT request_id FROM bad_set) THEN 'bad_input'
    WHEN v.venueid IS NULL THEN 'unknown_venue'
    WHEN p.request_id IN (SELECT request_id FROM unknown_act) THEN 'unknown_act'
    WHEN hour(p.gigdatetime) < 9 THEN 'start_window'
    WHEN p.request_id IN (SELECT request_id FROM set_length) THEN 'set_length'
    WHEN span.first_on <> p.gigdatetime THEN 'first_set'
    WHEN p.request_id IN (SELECT request_id FROM overlap) THEN 'overlap'
    WHEN p.request_id IN (SELECT request_id FROM bad_gap) THEN 'interval'
    WHEN p.request_id IN (SELECT request_id FROM brk) THEN 'same_act_break'
    WHEN trunc((epoch(span.last_end) - epoch(p.gigdatetime)) / 60) < 60 THEN 'min_length'
    WHEN span.last_end > CAST(CAST(p.gigdatetime AS DATE) AS TIMESTAMP)
         + (CASE WHEN p.request_id IN (SELECT request_id FROM loud) THEN 23 ELSE 25 END)
           * INTERVAL 1 HOUR THEN 'curfew'
    WHEN p.request_id IN (SELECT request_id FROM fees) THEN 'single_fee'
  END AS reason
FROM p LEFT JOIN v ON v.venuename = p.venuename LEFT JOIN span ON span.request_id = p.request_id
