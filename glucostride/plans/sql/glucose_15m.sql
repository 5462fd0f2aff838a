SELECT account, to_timestamp(ending - 900) AS window_start, to_timestamp(ending) AS window_end,
    avg(glucose_level) AS avg_glucose, count(*) AS n_levels
FROM windowed
WHERE glucose_level IS NOT NULL
GROUP BY account, ending
