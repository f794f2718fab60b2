-- Going-ahead gigs with no seat left, and by how much they are oversold.
WITH s AS (
    SELECT g.gigid, v.capacity, (SELECT COUNT(*) FROM ticket t WHERE t.gigid = g.gigid) AS sold
    FROM gig g JOIN venue v ON v.venueid = g.venueid WHERE g.gigstatus = 'G'
)
SELECT gigid, capacity, CAST(sold AS BIGINT) AS sold, CAST(sold - capacity AS BIGINT) AS oversold
FROM s WHERE capacity - sold <= 0
