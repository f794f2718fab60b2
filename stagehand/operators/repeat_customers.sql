-- Per headliner name, customers holding two or more tickets to its gigs.
WITH e AS (
    SELECT s.gigid, s.actid, s.ontime + s.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig s JOIN gig g ON g.gigid = s.gigid WHERE g.gigstatus = 'G'
), h AS (
    SELECT DISTINCT a.actname, e.gigid
    FROM e JOIN act a ON a.actid = e.actid
    WHERE e.endtime = (SELECT MAX(x.endtime) FROM e x WHERE x.gigid = e.gigid)
), c AS (
    SELECT h.actname, t.customername, COUNT(*) AS ticket_count
    FROM h JOIN ticket t ON t.gigid = h.gigid
    GROUP BY h.actname, t.customername HAVING COUNT(*) >= 2
)
SELECT actname, customername, CAST(ticket_count AS BIGINT) AS ticket_count FROM c
UNION ALL
SELECT DISTINCT actname, '[None]', CAST(NULL AS BIGINT) FROM h
WHERE actname NOT IN (SELECT actname FROM c)
ORDER BY actname, ticket_count DESC NULLS LAST, customername
