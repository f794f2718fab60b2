-- An act's overlapping sets in two different going-ahead gigs.
WITH s AS (
    SELECT DISTINCT a.actid, a.gigid, a.ontime, a.ontime + a.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig a JOIN gig g ON g.gigid = a.gigid WHERE g.gigstatus = 'G'
)
SELECT a.actid, a.gigid AS gigid_a, a.ontime AS ontime_a, b.gigid AS gigid_b, b.ontime AS ontime_b
FROM s a JOIN s b ON a.actid = b.actid AND a.gigid <> b.gigid
WHERE (a.ontime < b.ontime OR (a.ontime = b.ontime AND a.gigid < b.gigid))
  AND a.ontime < b.endtime AND b.ontime < a.endtime
