WITH cache AS (
    SELECT total_steps, floor(round(avg_glucose, 6))::BIGINT AS whole_glucose,
        recommendation AS reply
    FROM stored_recommendations
    WHERE total_steps IS NOT NULL AND avg_glucose BETWEEN 0 AND 10000
        AND regexp_matches(recommendation, '[^ \t\r\n]')
    QUALIFY row_number() OVER (
        PARTITION BY total_steps, whole_glucose ORDER BY written_at DESC, recommendation) = 1
)
SELECT account, window_end, total_steps, whole_glucose,
    if(reply IS NULL, 'model', 'cache') AS source,
    coalesce(reply, total_steps || '@' || whole_glucose) AS recommendation
FROM (SELECT *, floor(level)::BIGINT AS whole_glucose FROM summaries)
LEFT JOIN cache USING (total_steps, whole_glucose)
