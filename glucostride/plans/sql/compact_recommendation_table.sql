SELECT account, window_end, total_steps, avg_glucose, recommendation, written_at,
    count(*) OVER (PARTITION BY account, window_end) AS n_versions
FROM stored_recommendations
WHERE account IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account, window_end
    ORDER BY written_at DESC, total_steps DESC NULLS LAST, avg_glucose DESC NULLS LAST,
        recommendation DESC NULLS LAST) = 1
