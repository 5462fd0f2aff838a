SELECT account, window_end, total_steps, avg_glucose,
    CASE WHEN total_steps < 0 OR level = 0 THEN ''
        ELSE CASE WHEN level < 70 THEN 'low' WHEN level > 140 THEN 'high' ELSE 'in_range' END
            || if(total_steps > 0, '_active', '_idle')
    END AS recommendation,
    CASE WHEN total_steps < 0 THEN 'failed' WHEN level = 0 THEN 'refused' ELSE 'ok' END AS status
FROM summaries
