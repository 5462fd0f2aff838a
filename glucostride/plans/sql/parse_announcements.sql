SELECT message_id, status, account_id, instant AS event_time, bucket_name, object_name
FROM checked_announcements
WHERE status = 'ok'
UNION ALL BY NAME
SELECT message_id, status FROM checked_announcements WHERE status <> 'ok'
