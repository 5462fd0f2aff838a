SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_rows,
    count(*) FILTER (account IS NULL) AS n_no_account,
    count(*) FILTER (good_time IS NOT TRUE) AS n_bad_time,
    count(*) FILTER (good_time AND epoch_time > epoch(received_at + INTERVAL 180 SECONDS))
        AS n_ahead,
    count(*) FILTER (steps_count IS NULL) AS n_no_steps,
    count(*) FILTER (steps_count < 0) AS n_negative_steps,
    count(*) FILTER (isfinite(glucose_level) IS NOT TRUE) AS n_no_level,
    count(*) FILTER (isfinite(glucose_level) AND glucose_level NOT BETWEEN 20 AND 600)
        AS n_implausible_level,
    count(*) - count(DISTINCT (account, epoch_time, steps_count, glucose_level, received_at))
        AS n_repeats
FROM (SELECT *, epoch_time >= 0 AND epoch_time < 4102444800 AS good_time FROM readings)
GROUP BY day
