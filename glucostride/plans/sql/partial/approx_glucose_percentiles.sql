SELECT day, count(*) AS n_levels,
    min(glucose_level) AS min_glucose, max(glucose_level) AS max_glucose
FROM usable
WHERE glucose_level IS NOT NULL
GROUP BY day
