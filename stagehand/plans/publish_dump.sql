-- Every row that passes the declared column, length and start rules and refers only to such rows,
-- once, as its line in a text dump.
WITH a AS (
  SELECT DISTINCT * FROM act
  WHERE actid IS NOT NULL AND actname IS NOT NULL AND standardfee >= 0 AND length(actname) <= 100
    AND COALESCE(length(genre), 0) <= 100
), v AS (
  SELECT DISTINCT * FROM venue
  WHERE venueid IS NOT NULL AND length(venuename) <= 100 AND hirecost >= 0 AND capacity > 0
), g AS (
  SELECT DISTINCT * FROM gig
  WHERE gigid IS NOT NULL AND length(gigtitle) <= 100 AND gigstatus IN ('G', 'C') AND hour(gigdatetime) >= 9
    AND venueid IN (SELECT venueid FROM v)
), s AS (
  SELECT DISTINCT * FROM act_gig
  WHERE actgigfee >= 0 AND ontime IS NOT NULL AND duration BETWEEN 15 AND 90
    AND actid IN (SELECT actid FROM a) AND gigid IN (SELECT gigid FROM g)
), p AS (
  SELECT DISTINCT * FROM gig_ticket
  WHERE length(pricetype) = 1 AND price >= 0 AND gigid IN (SELECT gigid FROM g)
), k AS (
  SELECT DISTINCT * FROM ticket t
  WHERE ticketid IS NOT NULL AND length(customername) <= 100 AND length(customeremail) <= 100 AND cost >= 0
    AND EXISTS (SELECT 1 FROM p WHERE p.gigid = t.gigid AND p.pricetype = t.pricetype)
), cells AS (
  SELECT 'act' AS table_name, [actid::VARCHAR, actname, genre, standardfee::VARCHAR] AS row_cells FROM a
  UNION ALL SELECT 'venue', [venueid::VARCHAR, venuename, hirecost::VARCHAR, capacity::VARCHAR] FROM v
  UNION ALL SELECT 'gig', [gigid::VARCHAR, venueid::VARCHAR, gigtitle, strftime(gigdatetime, '%Y-%m-%d %H:%M:%S'), gigstatus] FROM g
  UNION ALL SELECT 'act_gig', [actid::VARCHAR, gigid::VARCHAR, actgigfee::VARCHAR, strftime(ontime, '%Y-%m-%d %H:%M:%S'),
                               duration::VARCHAR] FROM s
  UNION ALL SELECT 'gig_ticket', [gigid::VARCHAR, pricetype, price::VARCHAR] FROM p
  UNION ALL SELECT 'ticket', [ticketid::VARCHAR, gigid::VARCHAR, customername, customeremail, pricetype, cost::VARCHAR] FROM k
)
SELECT table_name, array_to_string(list_transform(row_cells, lambda c: COALESCE(
  replace(replace(replace(replace(c, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')), chr(9)) AS line
FROM cells
