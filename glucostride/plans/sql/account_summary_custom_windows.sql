SELECT account, to_timestamp(ending) AS window_end,
    coalesce(sum(steps_count) FILTER (epoch_time >= ending - 600), 0)::BIGINT AS total_steps,
    coalesce(avg(glucose_level), 0) AS avg_glucose, count(*) AS n_readings
FROM (SELECT *, unnest(generate_series(slot + 300, slot + 3600, 300)) AS ending FROM usable)
GROUP BY account, ending
