-- Child rows whose parent row is missing.
SELECT DISTINCT 'gig' AS table_name, CAST(c.gigid AS VARCHAR) AS row_key, 'gig.venueid' AS reference
FROM gig c WHERE c.venueid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM venue p WHERE p.venueid = c.venueid)
UNION
SELECT 'act_gig', c.actid || '|' || c.gigid || '|' || strftime(c.ontime, '%Y-%m-%d %H:%M:%S'), 'act_gig.actid'
FROM act_gig c WHERE c.actid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM act p WHERE p.actid = c.actid)
UNION
SELECT 'act_gig', c.actid || '|' || c.gigid || '|' || strftime(c.ontime, '%Y-%m-%d %H:%M:%S'), 'act_gig.gigid'
FROM act_gig c WHERE c.gigid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gig p WHERE p.gigid = c.gigid)
UNION
SELECT 'gig_ticket', c.gigid || '|' || c.pricetype, 'gig_ticket.gigid'
FROM gig_ticket c WHERE c.gigid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gig p WHERE p.gigid = c.gigid)
UNION
SELECT 'ticket', CAST(c.ticketid AS VARCHAR), 'ticket.gigid'
FROM ticket c WHERE c.gigid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gig p WHERE p.gigid = c.gigid)
UNION
SELECT 'ticket', CAST(c.ticketid AS VARCHAR), 'ticket.tier'
FROM ticket c WHERE c.gigid IS NOT NULL AND c.pricetype IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM gig_ticket p WHERE p.gigid = c.gigid AND p.pricetype = c.pricetype)
