SELECT account, day, coalesce(sum(steps), 0)::BIGINT AS day_steps,
    to_timestamp(min(slot) FILTER (so_far >= 10000) + 300) AS reached_at,
    (arg_min(so_far, slot) FILTER (so_far >= 10000))::BIGINT AS steps_at_goal
FROM (SELECT *, sum(steps) OVER (PARTITION BY account, day ORDER BY slot) AS so_far FROM slots)
GROUP BY account, day
