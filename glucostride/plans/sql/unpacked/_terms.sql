object_readings AS (
    SELECT bucket_name, object_name, line_no, account, epoch_time, steps_count, glucose_level,
        floor(epoch_time)::BIGINT // 300 * 300 AS slot
    FROM object_lines
    WHERE reason IS NULL
),

delivered AS (
    SELECT message_id, publish_time, object_readings.*
    FROM valid_announcements JOIN object_readings USING (bucket_name, object_name)
),

live_steps AS (
    SELECT account, to_timestamp(slot // 600 * 600 + 600) AS window_end,
        coalesce(sum(steps_count), 0)::BIGINT AS total_steps
    FROM delivered
    WHERE publish_time < window_end
    GROUP BY account, window_end
),

live_recommendations AS (
    SELECT account, to_timestamp(ending) AS window_end,
        coalesce(sum(steps_count) FILTER (slot = ending - 300), 0)::BIGINT AS total_steps,
        coalesce(avg(glucose_level), 0) AS avg_glucose,
        CASE WHEN round(avg_glucose, 6) = 0 THEN ''
            ELSE CASE WHEN round(avg_glucose, 6) < 70 THEN 'low'
                WHEN round(avg_glucose, 6) > 140 THEN 'high'
                ELSE 'in_range' END || if(total_steps > 0, '_active', '_idle')
        END AS recommendation
    FROM (SELECT *, unnest([slot + 300, slot + 600, slot + 900]) AS ending FROM delivered)
    WHERE publish_time < to_timestamp(ending)
    GROUP BY account, ending
)
