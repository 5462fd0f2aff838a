WITH steps AS (
    SELECT account, slot + 300 AS ending, steps AS total_steps FROM slots WHERE steps IS NOT NULL
), glucose AS (
    SELECT account, ending, avg(glucose_level) AS avg_glucose
    FROM windowed
    WHERE glucose_level IS NOT NULL
    GROUP BY account, ending
)
SELECT account, to_timestamp(ending - 300) AS window_start, to_timestamp(ending) AS window_end,
    total_steps, avg_glucose,
    CASE WHEN avg_glucose IS NULL THEN 'steps_only' WHEN total_steps IS NULL THEN 'glucose_only'
        ELSE 'both' END AS sides
FROM steps FULL JOIN glucose USING (account, ending)
