-- Cost of each gig at a known venue: each act's largest fee once, plus hire.
WITH per_act AS (
    SELECT gigid, actid, MAX(actgigfee) AS fee FROM act_gig GROUP BY gigid, actid
), fees AS (
    SELECT gigid, SUM(fee) AS act_fees FROM per_act GROUP BY gigid
)
SELECT g.gigid,
       CAST(COALESCE(f.act_fees, 0) AS BIGINT) AS act_fees,
       v.hirecost,
       CAST(COALESCE(f.act_fees, 0) + v.hirecost AS BIGINT) AS total_cost
FROM gig g
JOIN venue v ON v.venueid = g.venueid
LEFT JOIN fees f ON f.gigid = g.gigid
