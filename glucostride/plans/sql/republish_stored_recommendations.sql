SELECT *, json_object('account', account, 'total_steps', total_steps,
    'avg_glucose', avg_glucose, 'recommendation', recommendation)::VARCHAR AS payload
FROM (
    SELECT account, window_end, coalesce(total_steps, 0) AS total_steps,
        if(isfinite(avg_glucose), avg_glucose, 0) AS avg_glucose,
        coalesce(recommendation, '') AS recommendation
    FROM stored_recommendations
    WHERE account IS NOT NULL
)
