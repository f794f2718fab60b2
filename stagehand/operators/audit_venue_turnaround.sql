-- Going-ahead gigs at one venue overlapping or under 180 minutes apart.
WITH sp AS (
    SELECT g.gigid, g.venueid, g.gigdatetime AS starttime,
           COALESCE((SELECT MAX(s.ontime + s.duration * INTERVAL 1 MINUTE) FROM act_gig s WHERE s.gigid = g.gigid),
                    g.gigdatetime) AS endtime
    FROM gig g WHERE g.gigstatus = 'G'
)
SELECT a.venueid, a.gigid AS gigid_a, b.gigid AS gigid_b,
       CAST(date_diff('minute', a.endtime, b.starttime) AS BIGINT) AS gap_minutes
FROM sp a JOIN sp b ON a.venueid = b.venueid AND a.gigid <> b.gigid
WHERE (a.starttime < b.starttime OR (a.starttime = b.starttime AND a.gigid < b.gigid))
  AND b.starttime < a.endtime + INTERVAL 180 MINUTE
