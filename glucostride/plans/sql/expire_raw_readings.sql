-- Whatever an earlier run expires, the last one would expire too.
SELECT if(epoch(received_at) < last_run AND epoch_time < last_run - 86400, 'folded', 'raw') AS tier,
    account, to_timestamp(slot + 300) AS window_end, count(*) AS n_readings,
    coalesce(sum(steps_count), 0)::BIGINT AS total_steps,
    count(glucose_level) AS n_levels, avg(glucose_level) AS avg_glucose
FROM usable, (SELECT epoch(TIMESTAMP '2025-03-08') AS last_run)
GROUP BY ALL
