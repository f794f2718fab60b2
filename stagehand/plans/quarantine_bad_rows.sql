-- Rows set aside per table: a broken column rule, a key shared with other rows (one copy of
-- identical rows stays), or a missing parent row.  copy numbers the rows sharing a key.
WITH
a AS (SELECT CAST(actid AS VARCHAR) AS rk,
        ROW_NUMBER() OVER (PARTITION BY actid ORDER BY actid NULLS FIRST, actname NULLS FIRST,
                           genre NULLS FIRST, standardfee NULLS FIRST) AS cp,
        COUNT(*) OVER (PARTITION BY actid) AS nkey,
        COUNT(*) OVER (PARTITION BY actid, actname, genre, standardfee) AS nrow,
        COALESCE(actid IS NULL OR actname IS NULL OR standardfee IS NULL OR standardfee < 0
                 OR length(actname) > 100 OR length(genre) > 100, FALSE) AS badcol,
        FALSE AS missing
      FROM act),
v AS (SELECT CAST(venueid AS VARCHAR) AS rk,
        ROW_NUMBER() OVER (PARTITION BY venueid ORDER BY venueid NULLS FIRST, venuename NULLS FIRST,
                           hirecost NULLS FIRST, capacity NULLS FIRST) AS cp,
        COUNT(*) OVER (PARTITION BY venueid) AS nkey,
        COUNT(*) OVER (PARTITION BY venueid, venuename, hirecost, capacity) AS nrow,
        COALESCE(venueid IS NULL OR venuename IS NULL OR hirecost IS NULL OR capacity IS NULL
                 OR hirecost < 0 OR capacity <= 0 OR length(venuename) > 100, FALSE) AS badcol,
        FALSE AS missing
      FROM venue),
g AS (SELECT CAST(gigid AS VARCHAR) AS rk,
        ROW_NUMBER() OVER (PARTITION BY gigid ORDER BY gigid NULLS FIRST, venueid NULLS FIRST,
                           gigtitle NULLS FIRST, gigdatetime NULLS FIRST, gigstatus NULLS FIRST) AS cp,
        COUNT(*) OVER (PARTITION BY gigid) AS nkey,
        COUNT(*) OVER (PARTITION BY gigid, venueid, gigtitle, gigdatetime, gigstatus) AS nrow,
        COALESCE(gigid IS NULL OR venueid IS NULL OR gigtitle IS NULL OR gigdatetime IS NULL
                 OR gigstatus IS NULL OR gigstatus NOT IN ('G', 'C') OR length(gigtitle) > 100
                 OR length(gigstatus) <> 1, FALSE) AS badcol,
        venueid IS NOT NULL AND venueid NOT IN (SELECT venueid FROM venue WHERE venueid IS NOT NULL)
          AS missing
      FROM gig),
s AS (SELECT actid || '|' || gigid || '|' || strftime(ontime, '%Y-%m-%d %H:%M:%S') AS rk,
        ROW_NUMBER() OVER (PARTITION BY actid, gigid, ontime ORDER BY actid NULLS FIRST,
                           gigid NULLS FIRST, actgigfee NULLS FIRST, ontime NULLS FIRST,
                           duration NULLS FIRST) AS cp,
        COUNT(*) OVER (PARTITION BY actid, gigid, ontime) AS nkey,
        COUNT(*) OVER (PARTITION BY actid, gigid, actgigfee, ontime, duration) AS nrow,
        COALESCE(actid IS NULL OR gigid IS NULL OR actgigfee IS NULL OR ontime IS NULL
                 OR duration IS NULL OR actgigfee < 0, FALSE) AS badcol,
        (actid IS NOT NULL AND actid NOT IN (SELECT actid FROM act WHERE actid IS NOT NULL))
        OR (gigid IS NOT NULL AND gigid NOT IN (SELECT gigid FROM gig WHERE gigid IS NOT NULL))
          AS missing
      FROM act_gig),
p AS (SELECT gigid || '|' || pricetype AS rk,
        ROW_NUMBER() OVER (PARTITION BY gigid, pricetype ORDER BY gigid NULLS FIRST,
                           pricetype NULLS FIRST, price NULLS FIRST) AS cp,
        COUNT(*) OVER (PARTITION BY gigid, pricetype) AS nkey,
        COUNT(*) OVER (PARTITION BY gigid, pricetype, price) AS nrow,
        COALESCE(gigid IS NULL OR pricetype IS NULL OR price IS NULL OR price < 0
                 OR length(pricetype) <> 1, FALSE) AS badcol,
        gigid IS NOT NULL AND gigid NOT IN (SELECT gigid FROM gig WHERE gigid IS NOT NULL)
          AS missing
      FROM gig_ticket),
t AS (SELECT CAST(ticketid AS VARCHAR) AS rk,
        ROW_NUMBER() OVER (PARTITION BY ticketid ORDER BY ticketid NULLS FIRST, gigid NULLS FIRST,
                           customername NULLS FIRST, customeremail NULLS FIRST,
                           pricetype NULLS FIRST, cost NULLS FIRST) AS cp,
        COUNT(*) OVER (PARTITION BY ticketid) AS nkey,
        COUNT(*) OVER (PARTITION BY ticketid, gigid, customername, customeremail, pricetype, cost)
          AS nrow,
        COALESCE(ticketid IS NULL OR gigid IS NULL OR customername IS NULL OR customeremail IS NULL
                 OR pricetype IS NULL OR cost IS NULL OR cost < 0 OR length(customername) > 100
                 OR length(customeremail) > 100 OR length(pricetype) <> 1, FALSE) AS badcol,
        (gigid IS NOT NULL AND gigid NOT IN (SELECT gigid FROM gig WHERE gigid IS NOT NULL))
        OR (gigid IS NOT NULL AND pricetype IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM gig_ticket x WHERE x.gigid = t0.gigid AND x.pricetype = t0.pricetype))
          AS missing
      FROM ticket t0),
rows_all AS (
    SELECT 'act' AS table_name, * FROM a UNION ALL SELECT 'venue', * FROM v
    UNION ALL SELECT 'gig', * FROM g UNION ALL SELECT 'act_gig', * FROM s
    UNION ALL SELECT 'gig_ticket', * FROM p UNION ALL SELECT 'ticket', * FROM t),
flagged AS (SELECT *, nkey > 1 AND (nkey <> nrow OR cp > 1) AS dup FROM rows_all)
SELECT table_name, rk AS row_key, CAST(cp AS BIGINT) AS copy, 'column' AS reason FROM flagged WHERE badcol
UNION ALL SELECT table_name, rk, CAST(cp AS BIGINT), 'duplicate' FROM flagged WHERE dup
UNION ALL SELECT table_name, rk, CAST(cp AS BIGINT), 'missing_parent' FROM flagged WHERE missing
