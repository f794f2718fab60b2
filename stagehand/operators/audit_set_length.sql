-- Distinct sets outside 15..90 minutes.
SELECT DISTINCT actid, gigid, ontime, duration FROM act_gig WHERE duration < 15 OR duration > 90
