-- Gigs finishing after 23:00 with a rock or pop act, else after 01:00 the next day.
WITH m AS (
    SELECT s.gigid, MAX(s.ontime + s.duration * INTERVAL 1 MINUTE) AS endtime,
           COALESCE(BOOL_OR(a.genre IN ('rock', 'pop')), FALSE) AS loud
    FROM act_gig s LEFT JOIN act a ON a.actid = s.actid
    GROUP BY s.gigid
), c AS (
    SELECT g.gigid, m.endtime,
           CAST(CAST(g.gigdatetime AS DATE) AS TIMESTAMP)
             + CASE WHEN m.loud THEN INTERVAL 23 HOUR ELSE INTERVAL 25 HOUR END AS curfew
    FROM gig g JOIN m USING (gigid)
)
SELECT gigid, endtime, curfew FROM c WHERE endtime > curfew
