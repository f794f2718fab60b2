-- Gigs whose last set ends under 60 minutes after the start.
SELECT g.gigid, CAST(date_diff('minute', g.gigdatetime, m.last_end) AS BIGINT) AS minutes
FROM gig g JOIN (SELECT gigid, MAX(ontime + duration * INTERVAL 1 MINUTE) AS last_end FROM act_gig GROUP BY gigid) m
  USING (gigid)
WHERE date_diff('minute', g.gigdatetime, m.last_end) < 60
