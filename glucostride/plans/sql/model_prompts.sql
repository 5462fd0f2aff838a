SELECT account, window_end,
    'glucose level:' || round(level::DECIMAL(38, 6), 1)
        || ' mg/dL, steps counted for the last 5 mins:' || total_steps || ' steps' AS prompt_data,
    'A class of medical students is discussing these readings from a patient''s wearable: '
        || prompt_data || '. Explain what the two values may indicate, '
        || 'then give lifestyle recommendations in plain text.' AS prompt
FROM summaries
