-- Each act's sets in going-ahead gigs, with minutes since its previous set ended.
WITH s AS (
    SELECT DISTINCT a.actid, a.gigid, a.ontime, a.ontime + a.duration * INTERVAL 1 MINUTE AS endtime
    FROM act_gig a JOIN gig g ON g.gigid = a.gigid WHERE g.gigstatus = 'G'
)
SELECT actid, gigid, ontime, endtime,
       CAST(date_diff('minute',
            MAX(endtime) OVER (PARTITION BY actid ORDER BY ontime, gigid
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            ontime) AS BIGINT) AS minutes_since_previous
FROM s
