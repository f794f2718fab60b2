-- Sets after a positive gap outside 10..30 minutes.
WITH s AS (SELECT DISTINCT actid, gigid, ontime, ontime + duration * INTERVAL 1 MINUTE AS endtime FROM act_gig),
g AS (
    SELECT gigid, actid, ontime,
           date_diff('minute', MAX(endtime) OVER (PARTITION BY gigid ORDER BY ontime, actid
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), ontime) AS gap
    FROM s
)
SELECT gigid, actid, ontime, CAST(gap AS BIGINT) AS gap_minutes FROM g
WHERE (gap > 0 AND gap < 10) OR gap > 30
