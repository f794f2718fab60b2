-- Acts charged different fees for their sets in one gig.
SELECT gigid, actid, MIN(actgigfee) AS min_fee, MAX(actgigfee) AS max_fee
FROM act_gig GROUP BY gigid, actid HAVING MIN(actgigfee) <> MAX(actgigfee)
