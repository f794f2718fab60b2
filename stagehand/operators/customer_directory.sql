-- Ticket buyers by name and email, compared without case, spacing or Unicode composition.
WITH k AS (
    SELECT *, TRIM(REGEXP_REPLACE(NFC_NORMALIZE(LOWER(customername)), '\s+', ' ', 'g')) AS name_key,
           TRIM(REGEXP_REPLACE(NFC_NORMALIZE(LOWER(customeremail)), '\s+', ' ', 'g')) AS email_key
    FROM ticket
)
SELECT name_key, email_key, MIN(customername) AS customername,
       COUNT(DISTINCT {'n': customername, 'e': customeremail}) AS spellings, COUNT(*) AS tickets,
       COUNT(DISTINCT gigid) AS gigs, CAST(SUM(cost) AS BIGINT) AS amount_paid
FROM k GROUP BY name_key, email_key
