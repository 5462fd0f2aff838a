SELECT account, to_timestamp(ending) AS window_end,
    coalesce(sum(steps_count) FILTER (slot = ending - 300), 0)::BIGINT AS total_steps,
    coalesce(avg(glucose_level), 0) AS avg_glucose, count(DISTINCT object_name) AS n_files
FROM (
    SELECT *, unnest([slot + 300, slot + 600, slot + 900]) AS ending
    FROM object_readings SEMI JOIN record_files USING (bucket_name, object_name)
    WHERE bucket_name = 'wearable-feed'
)
GROUP BY account, ending
