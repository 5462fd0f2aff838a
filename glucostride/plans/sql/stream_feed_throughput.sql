SELECT to_timestamp(floor(epoch(publish_time) / 60) * 60) AS minute_start,
    count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
    count(*) FILTER (status <> 'ok') AS n_invalid,
    count(*) FILTER (status = 'ok' AND size_bytes IS NULL) AS n_missing,
    coalesce(sum(size_bytes) FILTER (status = 'ok'), 0)::BIGINT AS bytes_to_fetch
FROM checked_announcements LEFT JOIN bucket_objects USING (bucket_name, object_name)
GROUP BY minute_start
