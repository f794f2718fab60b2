-- Going-ahead gigs whose headliner is withdrawn, with the refunds due.
WITH e AS (
    SELECT s.gigid, s.actid, s.ontime + s.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig s JOIN gig g ON g.gigid = s.gigid WHERE g.gigstatus = 'G'
), h AS (
    SELECT DISTINCT e.gigid, a.actname FROM e JOIN act a ON a.actid = e.actid
    WHERE e.endtime = (SELECT MAX(x.endtime) FROM e x WHERE x.gigid = e.gigid)
), gigs AS (
    SELECT DISTINCT h.gigid FROM h JOIN cancel_request c ON c.gigid = h.gigid AND c.actname = h.actname
)
SELECT gigs.gigid,
       CAST((SELECT COUNT(*) FROM ticket t WHERE t.gigid = gigs.gigid) AS BIGINT) AS tickets_refunded,
       CAST(COALESCE((SELECT SUM(cost) FROM ticket t WHERE t.gigid = gigs.gigid), 0) AS BIGINT) AS amount_refunded
FROM gigs
