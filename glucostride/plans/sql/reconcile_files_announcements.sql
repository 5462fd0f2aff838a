WITH known AS (
    SELECT bucket_name, object_name FROM record_files
    UNION SELECT bucket_name, object_name FROM valid_announcements
)
SELECT bucket_name, object_name,
    CASE WHEN count(size_bytes) = 0 THEN 'missing'
        WHEN count(message_id) = 0 THEN 'unannounced'
        WHEN count(DISTINCT message_id) > 1 THEN 'reannounced'
        WHEN count(message_id) > 1 THEN 'redelivered'
    END AS status,
    count(message_id) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
    min(publish_time) AS first_published, max(publish_time) AS last_published
FROM known
LEFT JOIN bucket_objects USING (bucket_name, object_name)
LEFT JOIN valid_announcements USING (bucket_name, object_name)
GROUP BY bucket_name, object_name
HAVING status IS NOT NULL
