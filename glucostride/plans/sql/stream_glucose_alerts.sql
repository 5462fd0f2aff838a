WITH states AS (
    SELECT account, ending, avg(glucose_level) AS avg_glucose,
        CASE WHEN round(avg_glucose, 6) < 70 THEN 'low' WHEN round(avg_glucose, 6) > 180 THEN 'high'
            ELSE 'normal' END AS state
    FROM windowed
    WHERE glucose_level IS NOT NULL AND received_at < to_timestamp(ending + 300)
    GROUP BY account, ending
)
SELECT own.account, to_timestamp(own.ending) AS window_end, own.state,
    coalesce(earlier.state, 'unknown') AS previous_state, own.avg_glucose
FROM states AS own
LEFT JOIN states AS earlier ON earlier.account = own.account AND earlier.ending = own.ending - 300
WHERE own.state <> 'normal' AND own.state IS DISTINCT FROM earlier.state
