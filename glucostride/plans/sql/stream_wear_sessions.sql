WITH gaps AS (
    SELECT *, epoch_time - lag(epoch_time) OVER (PARTITION BY account ORDER BY epoch_time) AS gap
    FROM usable
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY account ORDER BY epoch_time) AS number
    FROM gaps
)
SELECT account, min(epoch_time) AS first_time, max(epoch_time) AS last_time, count(*) AS n_readings,
    coalesce(sum(steps_count), 0)::BIGINT AS total_steps, count(glucose_level) AS n_levels
FROM numbered
GROUP BY account, number
