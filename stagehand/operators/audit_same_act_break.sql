-- Sets directly after the same act's own set, with no break.
WITH s AS (SELECT DISTINCT actid, gigid, ontime, ontime + duration * INTERVAL 1 MINUTE AS endtime FROM act_gig),
p AS (
    SELECT gigid, actid, ontime,
           LAG(actid) OVER w AS prev_actid, LAG(endtime) OVER w AS prev_end
    FROM s WINDOW w AS (PARTITION BY gigid ORDER BY ontime, actid)
)
SELECT gigid, actid, ontime FROM p WHERE prev_actid = actid AND prev_end = ontime
