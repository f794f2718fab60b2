-- Each venue's going-ahead gigs in time order, with minutes since the previous gig ended.
WITH sp AS (
    SELECT g.gigid, g.venueid, g.gigdatetime AS starttime,
           COALESCE((SELECT MAX(s.ontime + s.duration * INTERVAL 1 MINUTE) FROM act_gig s WHERE s.gigid = g.gigid),
                    g.gigdatetime) AS endtime
    FROM gig g WHERE g.gigstatus = 'G'
)
SELECT venueid, gigid, starttime, endtime,
       CAST(date_diff('minute',
            MAX(endtime) OVER (PARTITION BY venueid ORDER BY starttime, gigid
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            starttime) AS BIGINT) AS minutes_since_previous
FROM sp
