"""Jobs: the daily pipeline over a landing zone, the older local job, and the
named jobs that read a lake folder and return a DataFrame (plus the reference
SQL used to test them)."""
