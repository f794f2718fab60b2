-- Gigs starting before 09:00 in the day.
SELECT gigid, gigdatetime FROM gig WHERE hour(gigdatetime) < 9
