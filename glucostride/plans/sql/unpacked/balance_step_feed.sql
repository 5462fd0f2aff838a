WITH lines AS (
    SELECT *, to_timestamp(slot // 600 * 600 + 600) AS window_end FROM object_readings
), counted AS (
    SELECT bucket_name, object_name, account, window_end, coalesce(steps_count, 0) AS steps,
        count(publish_time) AS n_all, count(*) FILTER (publish_time < window_end) AS n_timely
    FROM lines LEFT JOIN valid_announcements USING (bucket_name, object_name)
    GROUP BY bucket_name, object_name, line_no, account, window_end, steps_count
)
SELECT account, window_end, sum(steps)::BIGINT AS steps_stored,
    sum(if(n_all = 0, steps, 0))::BIGINT AS steps_unannounced,
    sum(if(n_all > 0 AND n_timely = 0, steps, 0))::BIGINT AS steps_missed,
    sum(steps * n_timely)::BIGINT AS steps_published,
    sum(steps * greatest(n_timely - 1, 0))::BIGINT AS steps_repeated,
    sum(n_all - n_timely)::BIGINT AS n_late
FROM counted
WHERE n_all > 0
    OR bucket_name = 'wearable-feed' AND object_name IN (SELECT object_name FROM record_files)
GROUP BY account, window_end
