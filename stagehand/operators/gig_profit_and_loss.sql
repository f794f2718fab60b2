-- Costs, revenue, profit and break-even tickets side by side.
WITH per_act AS (
    SELECT gigid, actid, MAX(actgigfee) AS fee FROM act_gig GROUP BY gigid, actid
), cost AS (
    SELECT g.gigid, g.gigstatus,
           COALESCE((SELECT SUM(fee) FROM per_act a WHERE a.gigid = g.gigid), 0) + v.hirecost AS total_cost
    FROM gig g JOIN venue v ON v.venueid = g.venueid
), rev AS (
    SELECT g.gigid,
           COALESCE((SELECT SUM(cost) FROM ticket t WHERE t.gigid = g.gigid), 0) AS revenue,
           (SELECT MIN(price) FROM gig_ticket p WHERE p.gigid = g.gigid) AS cheapest
    FROM gig g
)
SELECT c.gigid, c.gigstatus,
       CAST(c.total_cost AS BIGINT) AS total_cost,
       CAST(r.revenue AS BIGINT) AS revenue,
       CAST(r.revenue - c.total_cost AS BIGINT) AS profit,
       CAST(CASE WHEN c.total_cost > r.revenue AND r.cheapest > 0
                 THEN CEIL((c.total_cost - r.revenue) / r.cheapest) ELSE 0 END AS BIGINT) AS tickets_to_sell
FROM cost c JOIN rev r USING (gigid)
