-- Capacity, tickets sold and seats left for going-ahead gigs at known venues.
SELECT g.gigid, v.capacity,
       CAST((SELECT COUNT(*) FROM ticket t WHERE t.gigid = g.gigid) AS BIGINT) AS sold,
       CAST(v.capacity - (SELECT COUNT(*) FROM ticket t WHERE t.gigid = g.gigid) AS BIGINT) AS seats_left
FROM gig g JOIN venue v ON v.venueid = g.venueid
WHERE g.gigstatus = 'G'
