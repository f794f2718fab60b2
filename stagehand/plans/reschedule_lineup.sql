-- The whole act_gig after removing requested acts and moving later sets earlier.
WITH names AS (SELECT actname, MIN(actid) AS actid FROM act GROUP BY actname),
s AS (SELECT DISTINCT actid, gigid, actgigfee, ontime, duration FROM act_gig),
rm AS (
    SELECT DISTINCT c.gigid, n.actid FROM cancel_request c JOIN names n ON n.actname = c.actname
    WHERE EXISTS (SELECT 1 FROM s WHERE s.gigid = c.gigid AND s.actid = n.actid)
)
SELECT s.actid, s.gigid, s.actgigfee,
       s.ontime - COALESCE((SELECT SUM(x.duration) FROM s x JOIN rm ON rm.gigid = x.gigid AND rm.actid = x.actid
                            WHERE x.gigid = s.gigid AND x.ontime < s.ontime), 0) * INTERVAL 1 MINUTE AS ontime,
       s.duration
FROM s
WHERE NOT EXISTS (SELECT 1 FROM rm WHERE rm.gigid = s.gigid AND rm.actid = s.actid)
