SELECT account, to_timestamp(ending - 300) AS window_start, window_end, total_steps, avg_glucose
FROM summaries
