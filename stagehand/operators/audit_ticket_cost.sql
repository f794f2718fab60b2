-- Tickets for a missing tier, or charged other than the list price.
SELECT t.ticketid, t.gigid, t.pricetype, t.cost, p.price,
       CASE WHEN p.gigid IS NULL THEN 'no_tier' ELSE 'wrong_cost' END AS problem
FROM ticket t
LEFT JOIN gig_ticket p ON p.gigid = t.gigid AND p.pricetype = t.pricetype
LEFT JOIN gig g ON g.gigid = t.gigid
WHERE p.gigid IS NULL
   OR (t.cost IS DISTINCT FROM p.price
       AND NOT (COALESCE(g.gigstatus = 'C', FALSE) AND (t.cost = 0 OR t.cost = p.price)))
