-- Key values held by more than one row.
SELECT 'act' AS table_name, CAST(actid AS VARCHAR) AS row_key, COUNT(*) AS occurrences FROM act GROUP BY actid HAVING COUNT(*) > 1
UNION ALL SELECT 'venue', CAST(venueid AS VARCHAR), COUNT(*) FROM venue GROUP BY venueid HAVING COUNT(*) > 1
UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), COUNT(*) FROM gig GROUP BY gigid HAVING COUNT(*) > 1
UNION ALL SELECT 'act_gig', actid || '|' || gigid || '|' || strftime(ontime, '%Y-%m-%d %H:%M:%S'), COUNT(*)
          FROM act_gig GROUP BY actid, gigid, ontime HAVING COUNT(*) > 1
UNION ALL SELECT 'gig_ticket', gigid || '|' || pricetype, COUNT(*) FROM gig_ticket GROUP BY gigid, pricetype HAVING COUNT(*) > 1
UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), COUNT(*) FROM ticket GROUP BY ticketid HAVING COUNT(*) > 1
