SELECT account, to_timestamp(ending) AS window_end,
    coalesce(sum(steps_count) FILTER (slot = ending - 300), 0)::BIGINT AS total_steps,
    coalesce(avg(glucose_level), 0) AS avg_glucose
FROM windowed
WHERE received_at < to_timestamp(ending + 300)
GROUP BY account, ending
