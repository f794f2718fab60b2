-- From each gig's start to its last set end (its start when it has no sets).
SELECT g.gigid, g.venueid, g.gigstatus, g.gigdatetime AS starttime,
       COALESCE((SELECT MAX(s.ontime + s.duration * INTERVAL 1 MINUTE) FROM act_gig s WHERE s.gigid = g.gigid),
                g.gigdatetime) AS endtime
FROM gig g
