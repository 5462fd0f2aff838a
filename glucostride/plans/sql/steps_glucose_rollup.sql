WITH grains AS (
    SELECT *, 'account_hour' AS grain, account AS covers, slot // 3600 * 3600 AS start FROM usable
    UNION ALL SELECT *, 'account_day', account, slot // 86400 * 86400 FROM usable
    UNION ALL SELECT *, 'all_hour', '*', slot // 3600 * 3600 FROM usable
    UNION ALL SELECT *, 'all_day', '*', slot // 86400 * 86400 FROM usable
)
SELECT grain, covers AS account, to_timestamp(start) AS period_start,
    coalesce(sum(steps_count), 0)::BIGINT AS total_steps, avg(glucose_level) AS avg_glucose,
    count(glucose_level) AS n_levels, count(DISTINCT grains.account) AS n_accounts
FROM grains
GROUP BY grain, covers, start
