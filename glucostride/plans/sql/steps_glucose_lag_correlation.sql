WITH walked AS (
    SELECT account, slot, steps, unnest([0, 900, 1800, 3600]) AS lag_seconds
    FROM slots
    WHERE steps IS NOT NULL
)
SELECT walked.account, lag_seconds, count(*) AS n_pairs,
    CASE WHEN max(walked.steps) > min(walked.steps) AND max(mean) - min(mean) >= 1e-6
        THEN corr(walked.steps, mean) END AS correlation
FROM walked
JOIN glucose_slots AS later
    ON later.account = walked.account AND later.slot = walked.slot + lag_seconds
GROUP BY walked.account, lag_seconds
HAVING n_pairs >= 12
