-- Gigs holding more tickets than their venue's capacity.
SELECT g.gigid, CAST((SELECT COUNT(*) FROM ticket t WHERE t.gigid = g.gigid) AS BIGINT) AS tickets, v.capacity
FROM gig g JOIN venue v ON v.venueid = g.venueid
WHERE (SELECT COUNT(*) FROM ticket t WHERE t.gigid = g.gigid) > v.capacity
