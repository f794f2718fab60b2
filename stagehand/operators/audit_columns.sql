-- Declared column rules broken by stored values.
WITH v(table_name, row_key, column_name, "check") AS (
    SELECT 'act', CAST(actid AS VARCHAR), 'actid', 'null' FROM act WHERE actid IS NULL
    UNION ALL SELECT 'act', CAST(actid AS VARCHAR), 'actname', 'null' FROM act WHERE actname IS NULL
    UNION ALL SELECT 'act', CAST(actid AS VARCHAR), 'standardfee', 'null' FROM act WHERE standardfee IS NULL
    UNION ALL SELECT 'act', CAST(actid AS VARCHAR), 'standardfee', 'negative' FROM act WHERE standardfee < 0
    UNION ALL SELECT 'act', CAST(actid AS VARCHAR), 'actname', 'length' FROM act WHERE length(actname) > 100
    UNION ALL SELECT 'act', CAST(actid AS VARCHAR), 'genre', 'length' FROM act WHERE length(genre) > 100
    UNION ALL SELECT 'venue', CAST(venueid AS VARCHAR), 'venueid', 'null' FROM venue WHERE venueid IS NULL
    UNION ALL SELECT 'venue', CAST(venueid AS VARCHAR), 'venuename', 'null' FROM venue WHERE venuename IS NULL
    UNION ALL SELECT 'venue', CAST(venueid AS VARCHAR), 'hirecost', 'null' FROM venue WHERE hirecost IS NULL
    UNION ALL SELECT 'venue', CAST(venueid AS VARCHAR), 'capacity', 'null' FROM venue WHERE capacity IS NULL
    UNION ALL SELECT 'venue', CAST(venueid AS VARCHAR), 'hirecost', 'negative' FROM venue WHERE hirecost < 0
    UNION ALL SELECT 'venue', CAST(venueid AS VARCHAR), 'capacity', 'capacity' FROM venue WHERE capacity <= 0
    UNION ALL SELECT 'venue', CAST(venueid AS VARCHAR), 'venuename', 'length' FROM venue WHERE length(venuename) > 100
    UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), 'gigid', 'null' FROM gig WHERE gigid IS NULL
    UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), 'venueid', 'null' FROM gig WHERE venueid IS NULL
    UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), 'gigtitle', 'null' FROM gig WHERE gigtitle IS NULL
    UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), 'gigdatetime', 'null' FROM gig WHERE gigdatetime IS NULL
    UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), 'gigstatus', 'null' FROM gig WHERE gigstatus IS NULL
    UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), 'gigstatus', 'status' FROM gig WHERE gigstatus NOT IN ('G', 'C')
    UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), 'gigtitle', 'length' FROM gig WHERE length(gigtitle) > 100
    UNION ALL SELECT 'gig', CAST(gigid AS VARCHAR), 'gigstatus', 'length' FROM gig WHERE length(gigstatus) <> 1
    UNION ALL SELECT 'act_gig', k, 'actid', 'null' FROM (SELECT *, actid || '|' || gigid || '|' || strftime(ontime, '%Y-%m-%d %H:%M:%S') AS k FROM act_gig) WHERE actid IS NULL
    UNION ALL SELECT 'act_gig', k, 'gigid', 'null' FROM (SELECT *, actid || '|' || gigid || '|' || strftime(ontime, '%Y-%m-%d %H:%M:%S') AS k FROM act_gig) WHERE gigid IS NULL
    UNION ALL SELECT 'act_gig', k, 'actgigfee', 'null' FROM (SELECT *, actid || '|' || gigid || '|' || strftime(ontime, '%Y-%m-%d %H:%M:%S') AS k FROM act_gig) WHERE actgigfee IS NULL
    UNION ALL SELECT 'act_gig', k, 'ontime', 'null' FROM (SELECT *, actid || '|' || gigid || '|' || strftime(ontime, '%Y-%m-%d %H:%M:%S') AS k FROM act_gig) WHERE ontime IS NULL
    UNION ALL SELECT 'act_gig', k, 'duration', 'null' FROM (SELECT *, actid || '|' || gigid || '|' || strftime(ontime, '%Y-%m-%d %H:%M:%S') AS k FROM act_gig) WHERE duration IS NULL
    UNION ALL SELECT 'act_gig', k, 'actgigfee', 'negative' FROM (SELECT *, actid || '|' || gigid || '|' || strftime(ontime, '%Y-%m-%d %H:%M:%S') AS k FROM act_gig) WHERE actgigfee < 0
    UNION ALL SELECT 'gig_ticket', gigid || '|' || pricetype, 'gigid', 'null' FROM gig_ticket WHERE gigid IS NULL
    UNION ALL SELECT 'gig_ticket', gigid || '|' || pricetype, 'pricetype', 'null' FROM gig_ticket WHERE pricetype IS NULL
    UNION ALL SELECT 'gig_ticket', gigid || '|' || pricetype, 'price', 'null' FROM gig_ticket WHERE price IS NULL
    UNION ALL SELECT 'gig_ticket', gigid || '|' || pricetype, 'price', 'negative' FROM gig_ticket WHERE price < 0
    UNION ALL SELECT 'gig_ticket', gigid || '|' || pricetype, 'pricetype', 'length' FROM gig_ticket WHERE length(pricetype) <> 1
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'ticketid', 'null' FROM ticket WHERE ticketid IS NULL
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'gigid', 'null' FROM ticket WHERE gigid IS NULL
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'customername', 'null' FROM ticket WHERE customername IS NULL
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'customeremail', 'null' FROM ticket WHERE customeremail IS NULL
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'pricetype', 'null' FROM ticket WHERE pricetype IS NULL
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'cost', 'null' FROM ticket WHERE cost IS NULL
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'cost', 'negative' FROM ticket WHERE cost < 0
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'customername', 'length' FROM ticket WHERE length(customername) > 100
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'customeremail', 'length' FROM ticket WHERE length(customeremail) > 100
    UNION ALL SELECT 'ticket', CAST(ticketid AS VARCHAR), 'pricetype', 'length' FROM ticket WHERE length(pricetype) <> 1
)
SELECT DISTINCT table_name, row_key, column_name, "check" FROM v
