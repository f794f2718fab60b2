-- Tickets and still-paid amount per customer of each cancelled gig.
SELECT t.gigid, t.customername, t.customeremail,
       CAST(COUNT(*) AS BIGINT) AS tickets, CAST(COALESCE(SUM(t.cost), 0) AS BIGINT) AS still_paid
FROM ticket t JOIN gig g ON g.gigid = t.gigid
WHERE g.gigstatus = 'C'
GROUP BY t.gigid, t.customername, t.customeremail
