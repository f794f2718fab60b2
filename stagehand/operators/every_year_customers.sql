-- Per headliner name, customers with a ticket in every year the name headlined.
WITH e AS (
    SELECT s.gigid, s.actid, s.ontime + s.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig s JOIN gig g ON g.gigid = s.gigid WHERE g.gigstatus = 'G'
), h AS (
    SELECT DISTINCT a.actname, e.gigid, year(g.gigdatetime) AS yr
    FROM e JOIN act a ON a.actid = e.actid JOIN gig g ON g.gigid = e.gigid
    WHERE e.endtime = (SELECT MAX(x.endtime) FROM e x WHERE x.gigid = e.gigid)
), c AS (
    SELECT h.actname, t.customername, COUNT(*) AS ticket_count, COUNT(DISTINCT h.yr) AS years
    FROM h JOIN ticket t ON t.gigid = h.gigid
    GROUP BY h.actname, t.customername
), q AS (
    SELECT c.actname, c.customername, c.ticket_count FROM c
    WHERE c.years = (SELECT COUNT(DISTINCT yr) FROM h WHERE h.actname = c.actname)
)
SELECT actname, customername, CAST(ticket_count AS BIGINT) AS ticket_count FROM q
UNION ALL
SELECT DISTINCT actname, '[None]', CAST(NULL AS BIGINT) FROM h
WHERE actname NOT IN (SELECT actname FROM q)
ORDER BY actname, ticket_count DESC NULLS LAST, customername
