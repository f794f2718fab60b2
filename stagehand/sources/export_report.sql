-- The line-up report as numbered, headerless comma-separated lines in line-up order.
WITH s AS (SELECT DISTINCT gigid, actid, ontime, duration FROM act_gig),
l AS (
    SELECT s.gigid, s.actid, s.ontime AS t, a.actname,
           strftime(s.ontime, '%H:%M') AS on_text,
           strftime(s.ontime + s.duration * INTERVAL 1 MINUTE, '%H:%M') AS off_text
    FROM s JOIN act a ON a.actid = s.actid
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY gigid, t, actid) AS BIGINT) AS line_no,
       CAST(gigid AS VARCHAR) || ',' || actname || ',' || on_text || ',' || off_text AS line
FROM l
