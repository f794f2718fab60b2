-- Tickets per headliner name and gig year, with a Total row per name.
WITH e AS (
    SELECT s.gigid, s.actid, s.ontime + s.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig s JOIN gig g ON g.gigid = s.gigid WHERE g.gigstatus = 'G'
), h AS (
    SELECT DISTINCT a.actname, e.gigid
    FROM e JOIN act a ON a.actid = e.actid
    WHERE e.endtime = (SELECT MAX(x.endtime) FROM e x WHERE x.gigid = e.gigid)
), y AS (
    SELECT h.actname, CAST(year(g.gigdatetime) AS VARCHAR) AS year, COUNT(*) AS n
    FROM h JOIN gig g ON g.gigid = h.gigid JOIN ticket t ON t.gigid = h.gigid
    GROUP BY h.actname, year(g.gigdatetime)
), r AS (
    SELECT actname, year, n FROM y
    UNION ALL SELECT actname, 'Total', SUM(n) FROM y GROUP BY actname
)
SELECT actname, year, CAST(n AS BIGINT) AS tickets_sold
FROM r
ORDER BY (SELECT SUM(n) FROM y WHERE y.actname = r.actname), actname, year = 'Total', year
