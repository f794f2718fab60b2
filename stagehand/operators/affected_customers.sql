-- Distinct ticket holders of cancelled gigs.
SELECT DISTINCT t.gigid, t.customername, t.customeremail
FROM ticket t JOIN gig g ON g.gigid = t.gigid
WHERE g.gigstatus = 'C'
ORDER BY t.gigid, t.customername, t.customeremail NULLS LAST
