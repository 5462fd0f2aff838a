SELECT account, count(*) AS n_readings, max(received_at) AS last_received_at,
    first(glucose_level ORDER BY epoch_time DESC, received_at DESC, glucose_level DESC)
        FILTER (glucose_level IS NOT NULL) AS last_level,
    max(epoch_time) FILTER (glucose_level IS NOT NULL) AS last_level_time,
    last_received_at < TIMESTAMPTZ '2025-03-07 23:45:00Z' AS silent
FROM usable
WHERE epoch_time <= epoch(received_at + INTERVAL 180 SECONDS)
GROUP BY account
