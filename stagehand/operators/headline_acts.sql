-- Acts whose set ends at their going-ahead gig's latest set end; ties all count.
WITH e AS (
    SELECT s.gigid, s.actid, s.ontime + s.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig s JOIN gig g ON g.gigid = s.gigid WHERE g.gigstatus = 'G'
)
SELECT DISTINCT e.gigid, e.actid, a.actname
FROM e JOIN act a ON a.actid = e.actid
WHERE e.endtime = (SELECT MAX(x.endtime) FROM e x WHERE x.gigid = e.gigid)
