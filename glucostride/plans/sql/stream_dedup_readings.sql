SELECT account, epoch_time, steps_count, glucose_level, received_at,
    count(*) OVER copies AS n_copies,
    count(DISTINCT (steps_count, glucose_level)) OVER copies > 1 AS conflicting
FROM usable
WINDOW copies AS (PARTITION BY account, epoch_time)
QUALIFY row_number() OVER (
    copies ORDER BY received_at, steps_count NULLS LAST, glucose_level NULLS LAST) = 1
