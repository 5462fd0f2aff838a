WITH best AS (
    SELECT account, day, to_timestamp(slot // 600 * 600) AS best_10m_start,
        coalesce(sum(steps_count), 0)::BIGINT AS best_10m_steps
    FROM usable
    GROUP BY account, day, best_10m_start
    QUALIFY row_number() OVER (
        PARTITION BY account, day ORDER BY best_10m_steps DESC, best_10m_start) = 1
)
SELECT account, day, coalesce(sum(steps_count), 0)::BIGINT AS total_steps,
    best_10m_steps, best_10m_start, 5 * count(DISTINCT slot) AS worn_minutes,
    avg(glucose_level) AS avg_glucose, min(glucose_level) AS min_glucose,
    max(glucose_level) AS max_glucose, stddev_samp(glucose_level) AS sd_glucose
FROM usable JOIN best USING (account, day)
GROUP BY ALL
