SELECT reason, message_id, publish_time, bucket_name, object_name, line_no, raw_text
FROM valid_announcements JOIN object_lines USING (bucket_name, object_name)
WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT coalesce(if(status = 'ok', 'no_lines', status), 'missing_object') AS reason,
    message_id, publish_time, bucket_name, object_name
FROM valid_announcements LEFT JOIN unpacked_objects USING (bucket_name, object_name)
WHERE coalesce(n_lines, 0) = 0
UNION ALL BY NAME
SELECT 'message_' || status AS reason, message_id, publish_time, payload AS raw_text
FROM checked_announcements
WHERE status <> 'ok'
