SELECT account, day, count(*) AS n_slots FROM slots GROUP BY account, day
