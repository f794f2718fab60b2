-- Consecutive new gig ids for proposals, ascending with request_id.
WITH r AS (SELECT DISTINCT request_id FROM gig_proposal)
SELECT request_id,
       CAST((SELECT GREATEST(10000, COALESCE(MAX(gigid), 10000)) FROM gig)
            + ROW_NUMBER() OVER (ORDER BY request_id) AS BIGINT) AS new_gigid
FROM r
