-- An act starting a set in another going-ahead gig 0 to 59 minutes after a set ends.
WITH s AS (
    SELECT DISTINCT a.actid, a.gigid, a.ontime, a.ontime + a.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig a JOIN gig g ON g.gigid = a.gigid WHERE g.gigstatus = 'G'
)
SELECT a.actid, a.gigid AS gigid_a, a.ontime AS ontime_a, b.gigid AS gigid_b, b.ontime AS ontime_b,
       CAST(date_diff('minute', a.endtime, b.ontime) AS BIGINT) AS gap_minutes
FROM s a JOIN s b ON a.actid = b.actid AND a.gigid <> b.gigid
WHERE b.ontime >= a.endtime AND b.ontime < a.endtime + INTERVAL 60 MINUTE
