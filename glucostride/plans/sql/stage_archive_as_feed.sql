WITH shifted AS (
    SELECT *, epoch_time + 1296000 AS time, dense_rank() OVER (ORDER BY account) - 1 AS device
    FROM usable
    WHERE epoch_time + 1296000 < 4102444800
)
SELECT format('data/records_{}_{}_{}.gz', device % 32, device // 32, floor(time)::BIGINT // 60 * 60)
        AS object_name,
    account, count(*) AS n_lines, min(time) AS first_time, max(time) AS last_time,
    coalesce(sum(steps_count), 0)::BIGINT AS total_steps, avg(glucose_level) AS avg_glucose
FROM shifted
GROUP BY ALL
