WITH ranked AS (
    SELECT account, day, (slot % 86400 // 3600)::INT AS hour_of_day, glucose_level AS level,
        cume_dist() OVER (PARTITION BY account, hour_of_day ORDER BY glucose_level) AS share
    FROM usable
    WHERE glucose_level IS NOT NULL
)
SELECT account, hour_of_day, count(*) AS n_levels, count(DISTINCT day) AS n_days,
    min(level) FILTER (share >= 0.05) AS p05, min(level) FILTER (share >= 0.25) AS p25,
    min(level) FILTER (share >= 0.5) AS p50, min(level) FILTER (share >= 0.75) AS p75,
    min(level) FILTER (share >= 0.95) AS p95
FROM ranked
GROUP BY account, hour_of_day
