WITH account_days AS (
    SELECT account, coalesce(sum(steps), 0) AS day_steps, avg(level) AS day_level,
        count(*) FILTER (level BETWEEN 70 AND 180) / count(level) AS in_range
    FROM slots
    GROUP BY account, day
    HAVING count(level) >= 144
)
SELECT CASE WHEN day_steps < 5000 THEN 'low' WHEN day_steps >= 10000 THEN 'high' ELSE 'medium' END
        AS activity,
    count(*) AS n_days, count(DISTINCT account) AS n_accounts, avg(day_steps) AS avg_steps,
    avg(day_level) AS avg_glucose, avg(in_range) AS avg_in_range
FROM account_days
GROUP BY activity
