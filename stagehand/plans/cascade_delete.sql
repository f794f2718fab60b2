-- Rows removed per table when venues that hold nobody are deleted with all that depends on them.
WITH v AS (SELECT venueid FROM venue WHERE capacity <= 0),
g AS (SELECT gigid FROM gig WHERE venueid IN (SELECT venueid FROM v))
SELECT 'venue' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_deleted
FROM venue WHERE venueid IN (SELECT venueid FROM v)
UNION ALL SELECT 'gig', COUNT(*) FROM gig WHERE venueid IN (SELECT venueid FROM v)
UNION ALL SELECT 'act_gig', COUNT(*) FROM act_gig WHERE gigid IN (SELECT gigid FROM g)
UNION ALL SELECT 'gig_ticket', COUNT(*) FROM gig_ticket WHERE gigid IN (SELECT gigid FROM g)
UNION ALL SELECT 'ticket', COUNT(*) FROM ticket WHERE gigid IN (SELECT gigid FROM g)
