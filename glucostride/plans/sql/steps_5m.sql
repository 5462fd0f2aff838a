SELECT account, to_timestamp(slot) AS window_start, to_timestamp(slot + 300) AS window_end,
    coalesce(sum(steps_count), 0)::BIGINT AS total_steps, count(*) AS n_readings
FROM usable
GROUP BY account, slot
