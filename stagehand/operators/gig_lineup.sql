-- Every distinct set with the act's name and HH:mm start and finish.
WITH s AS (SELECT DISTINCT gigid, actid, ontime, duration FROM act_gig)
SELECT s.gigid, s.actid, a.actname,
       strftime(s.ontime, '%H:%M') AS ontime,
       strftime(s.ontime + s.duration * INTERVAL 1 MINUTE, '%H:%M') AS offtime
FROM s JOIN act a ON a.actid = s.actid
ORDER BY s.gigid, s.ontime, s.actid
