-- Purchase requests judged in request_id order; seats go to the earliest valid requests.
WITH r AS (SELECT DISTINCT * FROM purchase_request),
gi AS (
    SELECT g.gigid, g.gigstatus,
           GREATEST(0, COALESCE(v.capacity, 0) - (SELECT COUNT(*) FROM ticket t WHERE t.gigid = g.gigid)) AS seats
    FROM gig g LEFT JOIN venue v ON v.venueid = g.venueid
),
tiers AS (SELECT gigid, pricetype, MIN(price) AS price FROM gig_ticket GROUP BY gigid, pricetype),
j AS (
    SELECT r.request_id, r.gigid, gi.seats, tiers.price,
           CASE
             WHEN r.customername IS NULL OR NOT regexp_matches(r.customername, '[^\x00-\x20]')
                  OR length(r.customername) > 100
                  OR r.customeremail IS NULL OR NOT regexp_matches(r.customeremail, '[^\x00-\x20]')
                  OR length(r.customeremail) > 100
                  OR r.pricetype IS NULL OR length(r.pricetype) <> 1 THEN 'bad_input'
             WHEN gi.gigid IS NULL THEN 'unknown_gig'
             WHEN gi.gigstatus <> 'G' THEN 'cancelled_gig'
             WHEN tiers.gigid IS NULL THEN 'unknown_tier'
           END AS early
    FROM r
    LEFT JOIN gi ON gi.gigid = r.gigid
    LEFT JOIN tiers ON tiers.gigid = r.gigid AND tiers.pricetype = r.pricetype
),
k AS (
    SELECT *,
           CASE WHEN early IS NOT NULL THEN early
                WHEN ROW_NUMBER() OVER (PARTITION BY gigid, early IS NULL ORDER BY request_id) <= seats
                THEN 'accepted' ELSE 'sold_out' END AS outcome
    FROM j
)
SELECT request_id, gigid, outcome,
       CASE WHEN outcome = 'accepted' THEN price END AS cost,
       CASE WHEN outcome = 'accepted' THEN
           CAST((SELECT GREATEST(10000, COALESCE(MAX(ticketid), 10000)) FROM ticket)
                + ROW_NUMBER() OVER (PARTITION BY outcome = 'accepted' ORDER BY request_id) AS BIGINT)
       END AS ticketid
FROM k
