-- Mean paid price over tickets to going-ahead gigs, rounded half up.
SELECT CAST(CASE WHEN COUNT(*) > 0 THEN FLOOR((2 * SUM(t.cost) + COUNT(*)) / (2 * COUNT(*))) END AS BIGINT) AS avg_price
FROM ticket t
WHERE t.gigid IN (SELECT gigid FROM gig WHERE gigstatus = 'G')
