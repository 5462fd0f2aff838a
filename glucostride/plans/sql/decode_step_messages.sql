SELECT DISTINCT message_id,
    CASE WHEN twice THEN 'double' WHEN NOT twice THEN 'single' ELSE 'invalid' END AS encoding,
    account, total_steps, to_timestamp(floor(epoch(publish_time) / 600) * 600) AS window_end
FROM step_messages LEFT JOIN valid_steps USING (message_id, publish_time)
