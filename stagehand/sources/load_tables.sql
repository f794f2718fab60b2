-- Rows per base table, as read and as written.
SELECT 'act' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM act
UNION ALL SELECT 'venue', COUNT(*) FROM venue
UNION ALL SELECT 'gig', COUNT(*) FROM gig
UNION ALL SELECT 'act_gig', COUNT(*) FROM act_gig
UNION ALL SELECT 'gig_ticket', COUNT(*) FROM gig_ticket
UNION ALL SELECT 'ticket', COUNT(*) FROM ticket
