SELECT account, window_end, total_steps, avg_glucose,
    if(n_levels = 0, '', total_steps || '#' || (abs(total_steps) % 3 + 1)) AS recommendation,
    (abs(total_steps) % 3 + 1)::INT AS n_attempts
FROM (
    SELECT account, to_timestamp(ending) AS window_end,
        coalesce(sum(steps_count) FILTER (slot = ending - 300), 0)::BIGINT AS total_steps,
        coalesce(avg(glucose_level), 0) AS avg_glucose, count(glucose_level) AS n_levels
    FROM (SELECT *, unnest([slot + 300, slot + 600, slot + 900]) AS ending FROM delivered)
    WHERE publish_time < to_timestamp(ending)
    GROUP BY account, ending
)
