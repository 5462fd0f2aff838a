WITH fruitful AS (SELECT DISTINCT bucket_name, object_name, true AS delivers FROM object_readings)
SELECT message_id,
    CASE WHEN message.status <> 'ok' THEN 'invalid_message'
        WHEN named.status IS NULL THEN 'missing_object'
        WHEN named.status <> 'ok' THEN 'unreadable_object'
        WHEN delivers IS NULL THEN 'no_valid_line'
    END AS reason,
    publish_time, payload, count(*) AS n_deliveries
FROM checked_announcements AS message
LEFT JOIN unpacked_objects AS named USING (bucket_name, object_name)
LEFT JOIN fruitful USING (bucket_name, object_name)
WHERE reason IS NOT NULL
GROUP BY ALL
