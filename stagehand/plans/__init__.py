"""Batch change processing: each job takes the tables and a table of requests and
returns the new tables plus one outcome row per request.  Nothing is updated in
place; callers write the new tables to a new location."""
