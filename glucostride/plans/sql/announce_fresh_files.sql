SELECT *, json_object('account_id', account_id, 'event_time', event_time,
    'bucket_name', bucket_name, 'folder_name', folder_name, 'file_name', file_name
)::VARCHAR AS payload
FROM (
    SELECT file_name, account_id, '2025-03-09T00:00:41' AS event_time, bucket_name,
        'data' AS folder_name
    FROM record_files
    WHERE bucket_name = 'wearable-feed' AND shard IN (SELECT range::VARCHAR FROM range(32))
        AND file_epoch - epoch(TIMESTAMP '2025-03-09 00:00:00') BETWEEN 0 AND 180
)
