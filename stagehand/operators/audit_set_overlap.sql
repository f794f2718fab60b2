-- Unordered pairs of overlapping sets within one gig.
WITH s AS (SELECT DISTINCT actid, gigid, ontime, ontime + duration * INTERVAL 1 MINUTE AS endtime FROM act_gig)
SELECT a.gigid, a.actid AS actid_a, a.ontime AS ontime_a, b.actid AS actid_b, b.ontime AS ontime_b
FROM s a JOIN s b ON a.gigid = b.gigid
WHERE (a.ontime < b.ontime OR (a.ontime = b.ontime AND a.actid < b.actid))
  AND a.ontime < b.endtime AND b.ontime < a.endtime
