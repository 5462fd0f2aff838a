SELECT account, to_timestamp(ending) AS window_end,
    coalesce(sum(steps_count) FILTER (slot = ending - 300), 0)::BIGINT AS total_steps,
    coalesce(avg(glucose_level), 0) AS avg_glucose,
    count(*) FILTER (received_at >= to_timestamp(ending)) AS n_late,
    max(received_at) AS last_received_at
FROM windowed
GROUP BY account, ending
