-- Customers who held a ticket to a headliner name's gigs in a year and in the year before.
WITH e AS (
    SELECT s.gigid, s.actid, g.gigdatetime, s.ontime + s.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig s JOIN gig g ON g.gigid = s.gigid WHERE g.gigstatus = 'G'
), c AS (
    SELECT DISTINCT a.actname, YEAR(e.gigdatetime) AS year, t.customername
    FROM e JOIN act a ON a.actid = e.actid JOIN ticket t ON t.gigid = e.gigid
    WHERE e.endtime = (SELECT MAX(x.endtime) FROM e x WHERE x.gigid = e.gigid)
)
SELECT c.actname, CAST(c.year AS INTEGER) AS year, c.customername
FROM c JOIN c b ON b.actname = c.actname AND b.customername = c.customername AND b.year = c.year - 1
