SELECT account, window_end, total_steps, avg_glucose,
    CASE outcome WHEN 'kept' THEN recommendation WHEN 'refused' THEN ''
        ELSE CASE WHEN avg_glucose < 70 THEN 'low' WHEN avg_glucose > 140 THEN 'high'
            ELSE 'in_range' END || if(total_steps > 0, '_active', '_idle')
    END AS recommendation,
    outcome
FROM (
    SELECT *, CASE WHEN regexp_matches(recommendation, '[^ \t\r\n]') THEN 'kept'
        WHEN isfinite(avg_glucose) AND avg_glucose <> 0 THEN 'filled' ELSE 'refused' END AS outcome
    FROM stored_recommendations
)
