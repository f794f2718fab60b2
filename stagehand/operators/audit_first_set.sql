-- Gigs whose earliest set does not start at the gig's start.
SELECT g.gigid, g.gigdatetime, m.first_ontime
FROM gig g JOIN (SELECT gigid, MIN(ontime) AS first_ontime FROM act_gig GROUP BY gigid) m USING (gigid)
WHERE m.first_ontime <> g.gigdatetime
