-- Money taken per gig and its lowest list price.
SELECT g.gigid,
       CAST(COALESCE((SELECT SUM(t.cost) FROM ticket t WHERE t.gigid = g.gigid), 0) AS BIGINT) AS revenue,
       (SELECT MIN(p.price) FROM gig_ticket p WHERE p.gigid = g.gigid) AS cheapest_price
FROM gig g
